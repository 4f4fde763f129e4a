-- Summary of the enriched export over all lines.
WITH t AS (
    SELECT no_show = 'No' AS att, is_first_visit,
        coalesce(CASE WHEN regexp_full_match(trim(revenue_usd), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
             THEN TRY_CAST(trim(revenue_usd) AS DOUBLE) END, 0.0) AS rev,
        coalesce(CASE WHEN regexp_full_match(trim(booking_lead_days), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
             THEN TRY_CAST(trunc(TRY_CAST(trim(booking_lead_days) AS DOUBLE)) AS INTEGER) END, 0) AS lead
    FROM appointments_enriched
)
SELECT CAST(count(*) AS BIGINT) AS rows,
       count(*) FILTER (WHERE att) / count(*) AS show_up_rate,
       avg(CAST(is_first_visit AS DOUBLE)) AS first_visit_share,
       coalesce(CAST(sum(CAST(rev AS DECIMAL(38, 9))) FILTER (WHERE att) AS DOUBLE), 0) AS attended_revenue_total,
       CAST(sum(CAST(rev AS DECIMAL(38, 9))) FILTER (WHERE att) AS DOUBLE) / count(*) FILTER (WHERE att) AS attended_revenue_mean,
       avg(CAST(lead AS DOUBLE)) AS mean_lead_days
FROM t
