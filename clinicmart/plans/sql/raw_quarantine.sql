-- Raw lines failing at least one rule, with the failed rule names in order.
WITH lines AS (SELECT DISTINCT ON (source_line) * FROM appointments_raw),
r AS (
    SELECT source_line, appointment_id,
        list_filter([
            CASE WHEN patient_id IS NULL THEN 'null_patient' END,
            CASE WHEN NOT coalesce(regexp_full_match(appointment_day, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                 AND try_strptime(appointment_day, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL, false) THEN 'bad_appointment_day' END,
            CASE WHEN NOT coalesce(regexp_full_match(scheduled_day, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                 AND try_strptime(scheduled_day, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL, false) THEN 'bad_scheduled_day' END,
            CASE WHEN age IS NULL OR age < 0 OR age > 120 THEN 'bad_age' END,
            CASE WHEN no_show IS NULL OR no_show NOT IN ('Yes', 'No') THEN 'bad_no_show' END,
            CASE WHEN gender IS NULL OR gender NOT IN ('F', 'M') THEN 'bad_gender' END
        ], lambda x: x IS NOT NULL) AS reasons
    FROM lines
)
SELECT * FROM r WHERE len(reasons) > 0
