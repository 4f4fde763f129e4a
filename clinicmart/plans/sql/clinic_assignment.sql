-- Stable weighted clinic per patient from its hash bucket.
WITH p AS (SELECT DISTINCT patient_id FROM appointments_raw WHERE patient_id IS NOT NULL),
b AS (SELECT patient_id, CAST(('0x' || md5(CAST(patient_id AS VARCHAR)))::UHUGEINT % 100000 AS BIGINT) AS b FROM p)
SELECT patient_id,
       CASE WHEN b <= 20000 THEN 'C01' WHEN b <= 42500 THEN 'C02' WHEN b <= 55000 THEN 'C03'
            WHEN b <= 67500 THEN 'C04' WHEN b <= 78750 THEN 'C05' ELSE 'C06' END AS clinic_id,
       CASE WHEN b <= 42500 OR b > 78750 THEN 'premium' ELSE 'standard' END AS clinic_tier
FROM b
