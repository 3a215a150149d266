-- The daily mix reports of both layouts in one schema.
SELECT * EXCLUDE (file_id, file_name, report_date)
FROM daily_mix_lines
