-- Revenue and visits per clinic over every line marked exactly 'No'.
SELECT clinic_id, min(clinic_tier) AS clinic_tier,
       coalesce(CAST(sum(CAST(coalesce(CASE WHEN regexp_full_match(trim(revenue_usd), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
             THEN TRY_CAST(trim(revenue_usd) AS DOUBLE) END, 0.0) AS DECIMAL(38, 9))) AS DOUBLE), 0) AS revenue_usd,
       CAST(count(*) AS BIGINT) AS visits
FROM appointments_enriched WHERE no_show = 'No' AND clinic_id IS NOT NULL
GROUP BY clinic_id ORDER BY clinic_id
