-- The usable lines of every wind report, superseded ones too.
SELECT iso, file_name, report_date,
       day + to_hours(CAST(hour AS BIGINT) - 1) AS timestamp,
       CASE WHEN isfinite(output) THEN output END AS wind_gen
FROM (
    SELECT *,
           try_strptime(cells[1], '%m/%d/%Y') AS day,
           TRY_CAST(cells[2] AS DOUBLE) AS hour,
           TRY_CAST(cells[3] AS DOUBLE) AS output
    FROM report_cells
    WHERE feed = 'wind' AND line_number BETWEEN 5 AND line_count - 2 AND len(cells) = 3
      AND regexp_full_match(cells[1], '\d{1,2}/\d{1,2}/\d{4}')
)
WHERE day IS NOT NULL AND list_contains(range(1, 25), hour)
