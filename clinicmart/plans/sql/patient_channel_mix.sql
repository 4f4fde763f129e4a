-- Roster patients per acquisition channel with shares.
WITH c AS (SELECT acquisition_channel, count(*) AS n FROM patient_roster GROUP BY ALL)
SELECT acquisition_channel, CAST(n AS BIGINT) AS patients, round_even(n * 100.0 / sum(n) OVER () * 10, 0) / 10 AS pct
FROM c ORDER BY patients DESC, acquisition_channel
