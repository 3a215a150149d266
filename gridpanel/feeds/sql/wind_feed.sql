-- The usable lines of each market's latest wind report of a year.
SELECT iso, timestamp, wind_gen
FROM wind_lines
JOIN (
    SELECT iso, max(report_date) AS report_date
    FROM latest_report_files
    WHERE feed = 'wind'
    GROUP BY iso, year(report_date)
) USING (iso, report_date)
