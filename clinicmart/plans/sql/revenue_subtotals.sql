-- Appointments, attendance, patients and revenue by month, clinic and category with every subtotal.
WITH lines AS (
    SELECT DISTINCT appointment_id, appointment_day, clinic_id, treatment_category, patient_id, no_show, revenue_usd
    FROM appointments_enriched
), fact AS (
    SELECT strftime(try_strptime(appointment_day, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m') AS appt_yearmonth,
           clinic_id, treatment_category, patient_id, coalesce(no_show, '') <> 'Yes' AS attended,
           coalesce(CASE WHEN regexp_full_match(trim(revenue_usd), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(trim(revenue_usd) AS DOUBLE) END, 0.0) AS revenue
    FROM lines
    WHERE regexp_full_match(appointment_day, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
      AND try_strptime(appointment_day, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
)
SELECT appt_yearmonth, clinic_id, treatment_category,
       grouping(appt_yearmonth) = 1 AS all_months, grouping(clinic_id) = 1 AS all_clinics,
       grouping(treatment_category) = 1 AS all_categories,
       count(*) AS appointments, count(*) FILTER (WHERE attended) AS attended,
       count(DISTINCT patient_id) AS patients, CAST(sum(CAST(revenue AS DECIMAL(38, 9))) AS DOUBLE) AS revenue_usd
FROM fact
GROUP BY CUBE (appt_yearmonth, clinic_id, treatment_category)
