-- The mean whole price of each node and hour that has one.
SELECT iso, node, timestamp, avg(price) AS lmp
FROM price_cells
WHERE lmp_type = 'LMP' AND node IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
