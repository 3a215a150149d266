-- Each node's hourly price with its centred averages over 24 and 720 rows.
SELECT *,
       CASE WHEN count(*) OVER daily = 25 THEN (
           sum(lmp) OVER daily - (first_value(lmp) OVER daily + last_value(lmp) OVER daily) / 2
       ) / 24 END AS trend_24,
       CASE WHEN count(*) OVER monthly = 721 THEN (
           sum(lmp) OVER monthly - (first_value(lmp) OVER monthly + last_value(lmp) OVER monthly) / 2
       ) / 720 END AS trend_720
FROM node_hours
WINDOW daily AS (PARTITION BY iso, node ORDER BY timestamp ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING),
       monthly AS (PARTITION BY iso, node ORDER BY timestamp ROWS BETWEEN 360 PRECEDING AND 360 FOLLOWING)
