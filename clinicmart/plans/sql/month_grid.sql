-- Every month between the first and last visit x catalogue clinics x channels seen.
WITH d AS (
    SELECT CASE WHEN regexp_full_match(appointment_day, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                THEN try_strptime(appointment_day, '%Y-%m-%dT%H:%M:%SZ') END AS ts FROM appointments_enriched
), span AS (SELECT date_trunc('month', min(ts)) AS lo, date_trunc('month', max(ts)) AS hi FROM d),
months AS (SELECT strftime(m, '%Y-%m') AS yearmonth FROM span, generate_series(lo, hi, INTERVAL 1 MONTH) g(m)),
clinics AS (SELECT DISTINCT clinic_id FROM clinic_catalog WHERE clinic_id IS NOT NULL),
channels AS (SELECT DISTINCT acquisition_channel FROM appointments_enriched WHERE acquisition_channel IS NOT NULL)
SELECT yearmonth, clinic_id, acquisition_channel FROM months, clinics, channels
