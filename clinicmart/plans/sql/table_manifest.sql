-- Row and column count of every input table.
SELECT 'appointments_raw' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 15 AS column_count FROM appointments_raw
UNION ALL SELECT 'appointments_enriched', count(*), 29 FROM appointments_enriched
UNION ALL SELECT 'clinic_catalog', count(*), 8 FROM clinic_catalog
UNION ALL SELECT 'treatment_catalog', count(*), 5 FROM treatment_catalog
UNION ALL SELECT 'patient_roster', count(*), 11 FROM patient_roster
UNION ALL SELECT 'visit_history', count(*), 8 FROM visit_history
UNION ALL SELECT 'marketing_funnel', count(*), 8 FROM marketing_funnel
