-- Pooled conversion rates over distinct campaigns and the months covered.
WITH r AS (SELECT DISTINCT ON (campaign_id) * FROM marketing_funnel)
SELECT CAST(count(DISTINCT printf('%s-%02d', split_part(trim(month), '-', 1), TRY_CAST(split_part(trim(month), '-', 2) AS INTEGER))) AS BIGINT) AS months,
       CAST(sum(leads) AS BIGINT) AS leads, CAST(sum(consultations) AS BIGINT) AS consultations,
       CAST(sum(new_patients) AS BIGINT) AS new_patients,
       CASE WHEN sum(leads) <> 0 THEN sum(consultations) / sum(leads) END AS lead_to_consultation,
       CASE WHEN sum(consultations) <> 0 THEN sum(new_patients) / sum(consultations) END AS consultation_to_patient
FROM r
