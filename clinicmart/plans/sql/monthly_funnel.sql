-- Monthly funnel per clinic, tier and channel.
WITH lines AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY source_line) AS rn
        FROM appointments_enriched
    ) WHERE rn = 1
), clean AS (
    SELECT *,
        CASE WHEN regexp_full_match(appointment_day, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
             THEN try_strptime(appointment_day, '%Y-%m-%dT%H:%M:%SZ') END AS appt_ts,
        CASE WHEN regexp_full_match(scheduled_day, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
             THEN try_strptime(scheduled_day, '%Y-%m-%dT%H:%M:%SZ') END AS sched_ts,
        CASE WHEN no_show = 'Yes' THEN 1 ELSE 0 END AS ns,
        CAST(is_first_visit AS INTEGER) AS fv,
        coalesce(CASE WHEN regexp_full_match(trim(revenue_usd), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
             THEN TRY_CAST(trim(revenue_usd) AS DOUBLE) END, 0.0) AS rev,
        CASE WHEN regexp_full_match(trim(satisfaction_score), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
             THEN TRY_CAST(trim(satisfaction_score) AS DOUBLE) END AS sat,
        coalesce(CASE WHEN regexp_full_match(trim(booking_lead_days), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
             THEN TRY_CAST(trunc(TRY_CAST(trim(booking_lead_days) AS DOUBLE)) AS INTEGER) END, 0) AS lead
    FROM lines
)
SELECT strftime(appt_ts, '%Y-%m') AS yearmonth, CAST(year(appt_ts) AS INTEGER) AS year,
       CAST(month(appt_ts) AS INTEGER) AS month_num, strftime(appt_ts, '%b') AS month_name,
       'Q' || quarter(appt_ts) AS quarter, clinic_id, clinic_tier, acquisition_channel,
       CAST(count(*) AS BIGINT) AS total_leads,
       CAST(count(*) FILTER (WHERE fv = 1) AS BIGINT) AS new_patients,
       CAST(count(*) FILTER (WHERE ns = 0) AS BIGINT) AS attended,
       CAST(count(*) FILTER (WHERE ns = 1) AS BIGINT) AS no_shows,
       round_even(CAST(sum(CAST(rev AS DECIMAL(38, 9))) AS DOUBLE) * 100, 0) / 100 AS total_revenue,
       round_even(CAST(sum(CAST(rev AS DECIMAL(38, 9))) FILTER (WHERE rev > 0) AS DOUBLE)
                  / count(*) FILTER (WHERE rev > 0) * 100, 0) / 100 AS avg_revenue,
       round_even(count(*) FILTER (WHERE ns = 0) * 100.0 / count(*) * 10, 0) / 10 AS show_up_rate_pct,
       round_even(count(*) FILTER (WHERE fv = 1) * 100.0 / count(*) * 10, 0) / 10 AS new_patient_rate_pct
FROM clean
WHERE appt_ts IS NOT NULL AND clinic_id IS NOT NULL AND clinic_tier IS NOT NULL AND acquisition_channel IS NOT NULL
GROUP BY ALL
ORDER BY yearmonth, clinic_id, acquisition_channel
