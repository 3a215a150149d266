-- Load forecast errors per region, month and peak flag.
SELECT iso, region, CAST(date_trunc('month', timestamp) AS DATE) AS month,
       CAST(hour(timestamp) BETWEEN 7 AND 21 AS INTEGER) AS peak,
       count(*) AS n,
       avg(miss) AS bias,
       avg(abs(miss)) AS mae,
       sqrt(avg(miss ** 2)) AS rmse,
       avg(abs(miss) / nullif(abs(actual_load), 0)) AS mape
FROM (SELECT *, forecast_load - actual_load AS miss FROM load_feed)
GROUP BY ALL
