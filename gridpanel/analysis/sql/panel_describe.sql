-- Summary statistics of every numeric panel column. A row of nulls keeps them all listed.
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min,
       quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM (SELECT * FROM hourly_panel UNION ALL BY NAME SELECT NULL AS iso)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (iso, timestamp))))
GROUP BY column_name
