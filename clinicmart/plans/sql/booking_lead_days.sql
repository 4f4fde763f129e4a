-- Absolute floored whole days between booking and visit; 0 when unparseable.
WITH lines AS (
    SELECT DISTINCT ON (source_line) * FROM appointments_raw
), t AS (
    SELECT source_line, appointment_id,
        CASE WHEN regexp_full_match(appointment_day, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
             THEN try_strptime(appointment_day, '%Y-%m-%dT%H:%M:%SZ') END AS a,
        CASE WHEN regexp_full_match(scheduled_day, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
             THEN try_strptime(scheduled_day, '%Y-%m-%dT%H:%M:%SZ') END AS s
    FROM lines
)
SELECT source_line, appointment_id,
       CAST(coalesce(abs(floor(epoch(a - s) / 86400)), 0) AS INTEGER) AS booking_lead_days
FROM t
