-- No-show rate per home district, names trimmed and upper-cased.
WITH l AS (SELECT DISTINCT appointment_id, patient_id, neighbourhood, no_show FROM appointments_raw)
SELECT upper(trim(neighbourhood)) AS district, CAST(count(*) AS BIGINT) AS appointments,
       CAST(count(*) FILTER (WHERE no_show = 'Yes') AS BIGINT) AS no_shows,
       round_even(count(*) FILTER (WHERE no_show = 'Yes') * 100.0 / count(*) * 10, 0) / 10 AS no_show_rate_pct,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS patients
FROM l GROUP BY ALL
