-- Appointment ids delivered more than once and whether the copies are identical.
SELECT appointment_id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (patient_id, appointment_id, gender, scheduled_day, appointment_day, age, neighbourhood,
                       scholarship, hypertension, diabetes, alcoholism, handicap, sms_received, no_show, source_line)) = 1 AS identical,
       CAST(count(DISTINCT source_line) AS BIGINT) AS distinct_lines
FROM appointments_raw GROUP BY appointment_id HAVING count(*) >= 2
