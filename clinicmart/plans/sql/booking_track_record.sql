-- What was known of each booking's patient when it was made.
WITH lines AS (
    SELECT DISTINCT 1 AS export, appointment_id, patient_id, scheduled_day, appointment_day, no_show FROM appointments_raw
    UNION ALL
    SELECT DISTINCT 2, appointment_id, patient_id, scheduled_day, appointment_day, no_show FROM appointments_enriched
    UNION ALL
    SELECT DISTINCT 3, appointment_id, patient_id, scheduled_day, appointment_day, no_show FROM appointments_prior
), dated AS (
    SELECT export, appointment_id, patient_id, coalesce(no_show = 'Yes', false) AS missed,
           CASE WHEN regexp_full_match(appointment_day, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                THEN CAST(try_strptime(appointment_day, '%Y-%m-%dT%H:%M:%SZ') AS DATE) END AS day,
           CASE WHEN regexp_full_match(scheduled_day, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                THEN CAST(try_strptime(scheduled_day, '%Y-%m-%dT%H:%M:%SZ') AS DATE) END AS booked
    FROM lines
), known AS (
    SELECT b.appointment_id, count(v.day) AS visits, count(*) FILTER (WHERE v.missed) AS missed, max(v.day) AS last_day,
           max(v.day) FILTER (WHERE v.missed) AS last_missed_day
    FROM dated b LEFT JOIN dated v
      ON v.patient_id = b.patient_id AND v.day < b.booked AND NOT (v.export = 1 AND v.appointment_id = b.appointment_id)
    WHERE b.export = 1 GROUP BY ALL
)
SELECT b.appointment_id,
       CASE WHEN ok THEN visits END AS known_visits, CASE WHEN ok THEN known.missed END AS known_no_shows,
       CASE WHEN ok THEN last_day END AS last_visit_date,
       CASE WHEN ok THEN CAST(b.booked - last_day AS INTEGER) END AS days_since_last,
       CASE WHEN ok AND last_day IS NOT NULL THEN coalesce(last_missed_day = last_day, false) END AS last_missed
FROM (SELECT *, patient_id IS NOT NULL AND booked IS NOT NULL AS ok FROM dated WHERE export = 1) b JOIN known USING (appointment_id)
