-- The whole price of the listed hubs, hour by hour.
SELECT iso, timestamp, node, node_type, lmp_type, price AS lmp
FROM price_cells
WHERE lmp_type = 'LMP' AND node IN (SELECT node FROM price_hubs)
