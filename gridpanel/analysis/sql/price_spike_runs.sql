-- The runs of consecutive spike hours at every node.
SELECT iso, node, min(timestamp) AS run_start, max(timestamp) AS run_end,
       count(*) AS hours, max(lmp) AS max_lmp, avg(lmp) AS mean_lmp
FROM (
    SELECT *,
           timestamp - to_hours(row_number() OVER (PARTITION BY iso, node ORDER BY timestamp)) AS run
    FROM node_hours
    WHERE lmp >= 150
)
GROUP BY iso, node, run
