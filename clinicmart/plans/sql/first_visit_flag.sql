-- First line of each patient (nulls as one group) in file order.
WITH lines AS (
    SELECT DISTINCT ON (source_line) source_line, appointment_id, patient_id FROM appointments_raw
)
SELECT source_line, appointment_id, patient_id,
       source_line = min(source_line) OVER (PARTITION BY patient_id) AS is_first_visit
FROM lines
