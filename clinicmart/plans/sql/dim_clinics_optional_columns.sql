-- Clinic dimension from a clinic list without rent, chairs and opening date.
SELECT clinic_id, clinic_name, city, state, tier, CAST(NULL AS INTEGER) AS monthly_rent_usd,
       CAST(NULL AS INTEGER) AS capacity_chairs, CAST(NULL AS DATE) AS opened_date, CAST(NULL AS DOUBLE) AS years_open,
       upper(substr(tier, 1, 1)) || lower(substr(tier, 2)) AS tier_label
FROM clinic_catalog
ORDER BY CASE WHEN tier = 'premium' THEN 0 WHEN tier = 'standard' THEN 1 ELSE 9 END, clinic_id
