-- Monthly funnel laid over every month x catalogue clinic x channel cell.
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
), span AS (SELECT date_trunc('month', min(appt_ts)) AS lo, date_trunc('month', max(appt_ts)) AS hi FROM
        (SELECT CASE WHEN regexp_full_match(appointment_day, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                THEN try_strptime(appointment_day, '%Y-%m-%dT%H:%M:%SZ') END AS appt_ts FROM appointments_enriched)),
months AS (SELECT strftime(m, '%Y-%m') AS yearmonth FROM span, generate_series(lo, hi, INTERVAL 1 MONTH) g(m)),
clinics AS (SELECT DISTINCT clinic_id FROM clinic_catalog WHERE clinic_id IS NOT NULL),
channels AS (SELECT DISTINCT acquisition_channel FROM appointments_enriched WHERE acquisition_channel IS NOT NULL),
grid AS (SELECT * FROM months, clinics, channels),
cells AS (
    SELECT strftime(appt_ts, '%Y-%m') AS yearmonth, clinic_id, acquisition_channel,
           count(*) AS n, count(*) FILTER (WHERE fv = 1) AS nf, count(*) FILTER (WHERE ns = 0) AS att,
           CAST(sum(CAST(rev AS DECIMAL(38, 9))) AS DOUBLE) AS revenue,
           CAST(sum(CAST(rev AS DECIMAL(38, 9))) FILTER (WHERE rev > 0) AS DOUBLE) / count(*) FILTER (WHERE rev > 0) AS avg_rev
    FROM clean GROUP BY ALL
)
SELECT g.yearmonth, g.clinic_id, g.acquisition_channel,
       CAST(coalesce(n, 0) AS BIGINT) AS total_leads, CAST(coalesce(nf, 0) AS BIGINT) AS new_patients,
       CAST(coalesce(att, 0) AS BIGINT) AS attended, CAST(coalesce(n - att, 0) AS BIGINT) AS no_shows,
       coalesce(round_even(revenue * 100, 0) / 100, 0.0) AS total_revenue,
       round_even(avg_rev * 100, 0) / 100 AS avg_revenue,
       round_even(att * 100.0 / n * 10, 0) / 10 AS show_up_rate_pct
FROM grid g LEFT JOIN cells c USING (yearmonth, clinic_id, acquisition_channel)
