-- Patient roll-up with exact-rank quartile scores and value tiers.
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
), ref AS (SELECT max(appt_ts) AS r FROM clean), p AS (
    SELECT patient_id,
           arg_min(first_name, source_line) FILTER (WHERE first_name IS NOT NULL) AS first_name,
           arg_min(last_name, source_line) FILTER (WHERE last_name IS NOT NULL) AS last_name,
           arg_min(email, source_line) FILTER (WHERE email IS NOT NULL) AS email,
           arg_min(gender, source_line) FILTER (WHERE gender IS NOT NULL) AS gender,
           arg_min(age, source_line) FILTER (WHERE age IS NOT NULL) AS age,
           arg_min(clinic_id, source_line) FILTER (WHERE clinic_id IS NOT NULL) AS clinic_id,
           arg_min(acquisition_channel, source_line) FILTER (WHERE acquisition_channel IS NOT NULL) AS acquisition_channel,
           CAST(min(appt_ts) AS DATE) AS first_visit_date, CAST(max(appt_ts) AS DATE) AS last_visit_date,
           CAST(count(*) AS BIGINT) AS total_appointments,
           CAST(count(*) FILTER (WHERE ns = 0) AS BIGINT) AS attended_visits,
           round_even(CAST(sum(CAST(rev AS DECIMAL(38, 9))) AS DOUBLE) * 100, 0) / 100 AS lifetime_revenue,
           round_even(CAST(sum(CAST(rev AS DECIMAL(38, 9))) FILTER (WHERE rev > 0) AS DOUBLE)
                      / count(*) FILTER (WHERE rev > 0) * 100, 0) / 100 AS avg_spend_per_visit,
           round_even(avg(sat) * 100, 0) / 100 AS avg_satisfaction,
           CAST(count(DISTINCT treatment_category) AS BIGINT) AS treatment_diversity,
           CAST(floor(epoch(any_value(ref.r) - max(appt_ts)) / 86400) AS INTEGER) AS recency_days,
           CAST(count(*) FILTER (WHERE ns = 0) AS BIGINT) AS frequency,
           round_even(CAST(sum(CAST(rev AS DECIMAL(38, 9))) AS DOUBLE) * 100, 0) / 100 AS monetary,
           CAST(floor(epoch(max(appt_ts) - min(appt_ts)) / 86400) AS INTEGER) AS tenure_days
    FROM clean, ref
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
), r AS (
    SELECT *, count(*) OVER () AS n,
           row_number() OVER (ORDER BY recency_days, patient_id) AS rr,
           row_number() OVER (ORDER BY frequency, patient_id) AS fr,
           row_number() OVER (ORDER BY monetary, patient_id) AS mr
    FROM p
), s AS (
    SELECT * EXCLUDE (n, rr, fr, mr),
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
