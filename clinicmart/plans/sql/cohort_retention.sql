-- Retention cells per first-visit cohort month and activity month.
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
), pm AS (
    SELECT patient_id, year(appt_ts) * 12 + month(appt_ts) - 1 AS m, ns, fv FROM clean WHERE patient_id IS NOT NULL
), cohorts AS (
    SELECT patient_id, min(CASE WHEN fv = 1 THEN m END) AS c FROM pm GROUP BY patient_id
), cells AS (
    SELECT c, a.m, count(DISTINCT a.patient_id) AS active
    FROM pm a JOIN cohorts USING (patient_id)
    WHERE c IS NOT NULL AND a.ns = 0 AND a.m IS NOT NULL
    GROUP BY c, a.m
)
SELECT printf('%04d-%02d', c // 12, c % 12 + 1) AS cohort_month_str,
       printf('%04d-%02d', m // 12, m % 12 + 1) AS activity_month_str,
       CAST(m - c AS INTEGER) AS period_number,
       CAST(max(CASE WHEN m = c THEN active END) OVER (PARTITION BY c) AS BIGINT) AS cohort_size,
       CAST(active AS BIGINT) AS active_patients,
       round_even(CAST(active AS DOUBLE) / max(CASE WHEN m = c THEN active END) OVER (PARTITION BY c) * 100 * 10, 0) / 10 AS retention_rate
FROM cells
ORDER BY cohort_month_str, period_number
