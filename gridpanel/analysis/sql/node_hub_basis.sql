-- Each node's monthly distance from its market's mean hub price.
SELECT iso, node, CAST(date_trunc('month', timestamp) AS DATE) AS month,
       count(*) AS hours,
       avg(own.lmp) AS node_lmp,
       avg(hub.lmp) AS hub_lmp,
       avg(abs(own.lmp - hub.lmp)) AS mean_abs_basis
FROM node_hours AS own
JOIN mean_hub_price AS hub USING (iso, timestamp)
WHERE hub.lmp IS NOT NULL
GROUP BY ALL
