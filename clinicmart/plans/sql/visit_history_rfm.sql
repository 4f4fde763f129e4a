-- RFM scores for CRM patients from distinct visits.
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM visit_history),
ref AS (SELECT max(visit_date) AS r FROM v),
p AS (
    SELECT patient_id, CAST(any_value(ref.r) - max(visit_date) AS INTEGER) AS recency_days,
           CAST(count(*) AS BIGINT) AS frequency,
           round_even(coalesce(CAST(sum(CAST(revenue_usd AS DECIMAL(38, 9))) AS DOUBLE), 0) * 100, 0) / 100 AS monetary
    FROM v, ref GROUP BY patient_id
), r AS (
    SELECT *, count(*) OVER () AS n,
           row_number() OVER (ORDER BY recency_days, patient_id) AS rr,
           row_number() OVER (ORDER BY frequency, patient_id) AS fr,
           row_number() OVER (ORDER BY monetary, patient_id) AS mr
    FROM p
), s AS (
    SELECT patient_id, recency_days, frequency, monetary,
           CAST(CASE WHEN n = 1 THEN 2 ELSE 5 - greatest(1, (4 * (rr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS r_score,
           CAST(CASE WHEN n = 1 THEN 3 ELSE greatest(1, (4 * (fr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS f_score,
           CAST(CASE WHEN n = 1 THEN 3 ELSE greatest(1, (4 * (mr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS m_score
    FROM r
)
SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score,
       CASE WHEN r_score + f_score + m_score >= 10 THEN 'Champion'
            WHEN r_score + f_score + m_score >= 7 THEN 'Loyalist'
            WHEN r_score + f_score + m_score >= 5 THEN 'At-Risk' ELSE 'Lost' END AS ltv_tier
FROM s
