-- Each node's monthly peak and off-peak price, and its negative and spike hours.
SELECT iso, node, CAST(date_trunc('month', timestamp) AS DATE) AS month,
       count(*) AS hours,
       avg(lmp) FILTER (hour(timestamp) BETWEEN 7 AND 21) AS peak_lmp,
       avg(lmp) FILTER (hour(timestamp) NOT BETWEEN 7 AND 21) AS offpeak_lmp,
       count(*) FILTER (lmp < 0) AS negative_hours,
       count(*) FILTER (lmp >= 150) AS spike_hours
FROM node_hours
GROUP BY ALL
