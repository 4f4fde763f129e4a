-- Distinct CRM visits per clinic with shares.
WITH v AS (SELECT DISTINCT ON (visit_id) visit_id, clinic_id FROM visit_history),
c AS (SELECT clinic_id, count(*) AS n FROM v GROUP BY ALL)
SELECT clinic_id, CAST(n AS BIGINT) AS visits, round_even(n * 100.0 / sum(n) OVER () * 10, 0) / 10 AS pct
FROM c ORDER BY visits DESC, clinic_id
