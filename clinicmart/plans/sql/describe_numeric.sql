-- Count, mean, sample deviation, extremes and interpolated quartiles per integer column.
WITH long AS (
    UNPIVOT (SELECT CAST(patient_id AS DOUBLE) AS patient_id, CAST(appointment_id AS DOUBLE) AS appointment_id,
                    CAST(age AS DOUBLE) AS age, CAST(scholarship AS DOUBLE) AS scholarship,
                    CAST(hypertension AS DOUBLE) AS hypertension, CAST(diabetes AS DOUBLE) AS diabetes,
                    CAST(alcoholism AS DOUBLE) AS alcoholism, CAST(handicap AS DOUBLE) AS handicap,
                    CAST(sms_received AS DOUBLE) AS sms_received, CAST(source_line AS DOUBLE) AS source_line
             FROM appointments_raw)
    ON COLUMNS(*) INTO NAME column_name VALUE v
)
SELECT column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY column_name
