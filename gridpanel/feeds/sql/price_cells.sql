-- Every hourly cell of the daily price rows.
SELECT iso,
       report_date + to_hours(CAST(hour_column[4:] AS BIGINT) - 1) AS timestamp,
       node, node_type, lmp_type, price
FROM node_prices UNPIVOT INCLUDE NULLS (price FOR hour_column IN (COLUMNS('^he_')))
