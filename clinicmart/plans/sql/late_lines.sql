-- Lines dated more than seven days before the latest visit day of earlier lines.
WITH lines AS (
    SELECT DISTINCT ON (source_line) source_line, appointment_id,
        CASE WHEN regexp_full_match(appointment_day, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
             THEN try_strptime(appointment_day, '%Y-%m-%dT%H:%M:%SZ') END AS d
    FROM appointments_raw
), m AS (
    SELECT *, max(d) OVER (ORDER BY source_line ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_day FROM lines
)
SELECT source_line, appointment_id, d AS appointment_day, max_seen_day,
       CAST(floor(epoch(max_seen_day - d) / 86400) AS INTEGER) AS days_late
FROM m WHERE d IS NOT NULL AND epoch(max_seen_day - d) > 7 * 86400
