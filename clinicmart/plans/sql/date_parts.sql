-- Calendar columns of every distinct raw line whose visit day parses.
WITH lines AS (SELECT DISTINCT appointment_id, appointment_day FROM appointments_raw),
t AS (
    SELECT appointment_id,
        CASE WHEN regexp_full_match(appointment_day, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
             THEN try_strptime(appointment_day, '%Y-%m-%dT%H:%M:%SZ') END AS ts
    FROM lines
)
SELECT appointment_id, CAST(ts AS DATE) AS appt_date, CAST(year(ts) AS INTEGER) AS appt_year,
       CAST(month(ts) AS INTEGER) AS appt_month_num, strftime(ts, '%b') AS appt_month_name,
       'Q' || quarter(ts) AS appt_quarter, strftime(ts, '%Y-%m') AS appt_yearmonth,
       CAST(weekofyear(ts) AS INTEGER) AS appt_week, strftime(ts, '%A') AS appt_dayofweek
FROM t WHERE ts IS NOT NULL
