-- Distinct appointments per acquisition channel with shares.
WITH l AS (SELECT DISTINCT appointment_id, acquisition_channel FROM appointments_enriched WHERE acquisition_channel IS NOT NULL),
c AS (SELECT acquisition_channel, count(*) AS n FROM l GROUP BY ALL)
SELECT acquisition_channel, CAST(n AS BIGINT) AS appointments, round_even(n * 100.0 / sum(n) OVER () * 10, 0) / 10 AS pct
FROM c ORDER BY appointments DESC, acquisition_channel
