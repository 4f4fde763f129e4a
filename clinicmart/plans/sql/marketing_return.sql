WITH campaigns AS (
    SELECT DISTINCT campaign_id, month, clinic_id, channel, new_patients, ad_spend_usd FROM marketing_funnel
),
spent AS (
    SELECT split_part(month, '-', 1) || '-' || lpad(split_part(month, '-', 2), 2, '0') AS month, clinic_id, channel,
           coalesce(sum(CAST(ad_spend_usd AS DECIMAL(18, 2))), 0) AS spend, sum(new_patients) AS reported
    FROM campaigns GROUP BY ALL
),
paid AS (
    SELECT patient_id, sum(CAST(revenue_usd AS DECIMAL(18, 2))) AS revenue
    FROM (SELECT DISTINCT visit_id, patient_id, revenue_usd FROM visit_history) GROUP BY patient_id
),
earned AS (
    SELECT strftime(first_visit_date, '%Y-%m') AS month, clinic_id, acquisition_channel AS channel,
           count(*) AS registered, coalesce(sum(revenue), 0) AS revenue
    FROM patient_roster LEFT JOIN paid USING (patient_id) GROUP BY ALL
)
SELECT month, clinic_id, channel,
       CAST(coalesce(spend, 0) AS DOUBLE) AS ad_spend_usd,
       CAST(coalesce(reported, 0) AS BIGINT) AS reported_patients,
       CAST(coalesce(registered, 0) AS BIGINT) AS registered_patients,
       CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue_usd,
       CASE WHEN spend <> 0 THEN CAST(coalesce(revenue, 0) AS DOUBLE) / CAST(spend AS DOUBLE) END AS return_on_spend
FROM spent FULL JOIN earned USING (month, clinic_id, channel)
ORDER BY month, clinic_id, channel
