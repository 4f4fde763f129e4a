-- Cleaned age and lead days of every distinct line with their BI bands.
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
SELECT appointment_id, CASE WHEN age < 0 THEN 0 ELSE age END AS age,
       CASE WHEN greatest(age, 0) > 17 AND greatest(age, 0) <= 29 THEN '18–29'
            WHEN greatest(age, 0) > 29 AND greatest(age, 0) <= 44 THEN '30–44'
            WHEN greatest(age, 0) > 44 AND greatest(age, 0) <= 59 THEN '45–59'
            WHEN greatest(age, 0) > 59 AND greatest(age, 0) <= 120 THEN '60+' END AS age_band,
       lead AS booking_lead_days,
       CASE WHEN lead > -1 AND lead <= 0 THEN 'Same day' WHEN lead > 0 AND lead <= 7 THEN '1–7 days'
            WHEN lead > 7 AND lead <= 30 THEN '8–30 days' WHEN lead > 30 AND lead <= 9999 THEN '30+ days' END AS lead_time_bucket
FROM clean
