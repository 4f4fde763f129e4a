-- Gap-free patient keys in order of first appearance.
WITH p AS (SELECT patient_id, min(source_line) AS first_line FROM appointments_raw WHERE patient_id IS NOT NULL GROUP BY patient_id)
SELECT patient_id, 'P' || lpad(CAST(row_number() OVER (ORDER BY first_line, patient_id) AS VARCHAR), 5, '0') AS patient_key, first_line
FROM p
