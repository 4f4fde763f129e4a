-- Visits per roster patient and total visit revenue.
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM visit_history),
a AS (SELECT count(*) AS visits, coalesce(CAST(sum(CAST(revenue_usd AS DECIMAL(38, 9))) AS DOUBLE), 0) AS total_revenue FROM v),
p AS (SELECT count(*) AS patients FROM patient_roster)
SELECT CAST(visits AS BIGINT) AS visits, CAST(patients AS BIGINT) AS patients,
       visits / patients AS visits_per_patient, total_revenue
FROM a, p
