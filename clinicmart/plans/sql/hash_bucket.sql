-- MD5 of the id text as a 128-bit unsigned integer, modulo 100000.
WITH p AS (SELECT DISTINCT patient_id FROM appointments_raw WHERE patient_id IS NOT NULL),
h AS (SELECT patient_id, md5(CAST(patient_id AS VARCHAR)) AS d FROM p)
SELECT patient_id,
       CAST(CAST(('0x' || d)::UHUGEINT % 100000 AS BIGINT) AS INTEGER) AS hash_bucket
FROM h
