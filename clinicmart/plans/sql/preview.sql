-- The first five distinct lines in file order.
SELECT * FROM (SELECT DISTINCT * FROM appointments_raw) ORDER BY source_line LIMIT 5
