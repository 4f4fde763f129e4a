-- Count, distinct values, most frequent value (ties: smallest) per text column.
WITH long AS (
    UNPIVOT (SELECT gender, scheduled_day, appointment_day, neighbourhood, no_show FROM appointments_raw)
    ON gender, scheduled_day, appointment_day, neighbourhood, no_show INTO NAME column_name VALUE value
), v AS (
    SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL
)
SELECT column_name, CAST(sum(n) AS BIGINT) AS count, CAST(count(*) AS BIGINT) AS distinct_values,
       arg_min(value, (-n, value)) AS top, CAST(max(n) AS BIGINT) AS freq
FROM v GROUP BY column_name
