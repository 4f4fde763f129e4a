-- Distinct appointments per treatment category with shares.
WITH l AS (SELECT DISTINCT appointment_id, treatment_category FROM appointments_enriched WHERE treatment_category IS NOT NULL),
c AS (SELECT treatment_category, count(*) AS n FROM l GROUP BY ALL)
SELECT treatment_category, CAST(n AS BIGINT) AS appointments, round_even(n * 100.0 / sum(n) OVER () * 10, 0) / 10 AS pct
FROM c ORDER BY appointments DESC, treatment_category
