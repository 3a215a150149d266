-- Every day from a market's first price report to its last.
SELECT iso,
       CAST(unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY)) AS DATE) AS day,
       max(report_date) AS as_of
FROM node_prices
GROUP BY iso
