-- The usable lines of the daily mix reports whose header is where their date says it is.
WITH laid_out AS (
    SELECT *,
           CASE WHEN report_date <= DATE '2016-01-03' THEN 8 ELSE 4 END AS header_line,
           CASE WHEN report_date <= DATE '2016-01-03' THEN cells[35:40] ELSE cells[27:32] END AS fuels
    FROM report_cells
    WHERE feed = 'mix'
), headers AS (
    SELECT file_id, [lower(name) FOR name IN fuels] AS names
    FROM laid_out
    WHERE line_number = header_line
), data AS (
    SELECT *,
           TRY_CAST(cells[1] AS DOUBLE) AS hour,
           [CASE WHEN isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE) END
            FOR cell IN fuels] AS outputs
    FROM laid_out
    WHERE line_number > header_line AND line_number < line_count - 2
)
SELECT file_id, file_name, report_date, iso,
       report_date + to_hours(CAST(hour AS BIGINT) - 1) AS timestamp,
       outputs[list_position(names, 'coal')] AS coal,
       outputs[list_position(names, 'gas')] AS gas,
       outputs[list_position(names, 'hydro')] AS hydro,
       outputs[list_position(names, 'nuclear')] AS nuclear,
       outputs[list_position(names, 'wind')] AS wind,
       outputs[list_position(names, 'other')] AS other
FROM data
JOIN headers USING (file_id)
WHERE list_sort(names) = ['coal', 'gas', 'hydro', 'nuclear', 'other', 'wind']
  AND list_contains(range(1, 25), hour)
