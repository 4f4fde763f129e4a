-- Spend, new patients and cost per new patient by normalised month and channel.
WITH r AS (SELECT DISTINCT ON (campaign_id) * FROM marketing_funnel),
m AS (SELECT *, printf('%s-%02d', split_part(trim(month), '-', 1), TRY_CAST(split_part(trim(month), '-', 2) AS INTEGER)) AS mm FROM r)
SELECT mm AS month, channel, CAST(count(*) AS BIGINT) AS campaigns,
       coalesce(CAST(sum(CAST(ad_spend_usd AS DECIMAL(38, 9))) AS DOUBLE), 0) AS ad_spend_usd,
       CAST(sum(leads) AS BIGINT) AS leads, CAST(sum(new_patients) AS BIGINT) AS new_patients,
       CASE WHEN sum(new_patients) <> 0 THEN coalesce(CAST(sum(CAST(ad_spend_usd AS DECIMAL(38, 9))) AS DOUBLE), 0) / sum(new_patients) END AS cost_per_new_patient
FROM m GROUP BY ALL
