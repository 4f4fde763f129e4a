-- Kaplan-Meier share of patients who are still away after their first treatment.
WITH visits AS (
    SELECT DISTINCT visit_id, patient_id, treatment_id, visit_date FROM visit_history
), firsts AS (
    SELECT patient_id, min(visit_date) AS first_day FROM visits GROUP BY patient_id
), patients AS (
    SELECT f.patient_id, f.first_day,
           (SELECT arg_min(v.treatment_id, v.visit_id) FROM visits v
            WHERE v.patient_id = f.patient_id AND v.visit_date = f.first_day) AS first_treatment_id,
           (SELECT min(v.visit_date) FROM visits v
            WHERE v.patient_id = f.patient_id AND v.visit_date > f.first_day) AS back
    FROM firsts f
), waits AS (
    SELECT first_treatment_id, back IS NOT NULL AS came_back,
           date_diff('day', first_day, coalesce(back, (SELECT max(visit_date) FROM visits))) AS wait
    FROM patients
), steps AS (
    SELECT first_treatment_id, CAST(wait AS INTEGER) AS days, count(*) AS returned
    FROM waits WHERE came_back GROUP BY ALL
), risk AS (
    SELECT s.first_treatment_id, s.days,
           (SELECT count(*) FROM waits w WHERE w.first_treatment_id = s.first_treatment_id AND w.wait >= s.days) AS at_risk,
           s.returned
    FROM steps s
)
SELECT first_treatment_id, days, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY first_treatment_id ORDER BY days) AS share_away
FROM risk
