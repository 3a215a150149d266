-- The usable rows of each market's latest load report of a year.
SELECT iso, timestamp, region, forecast_load, actual_load
FROM checked_load_rows
QUALIFY report_date = max(report_date) OVER (PARTITION BY iso, year(report_date)) AND reason = 'ok'
