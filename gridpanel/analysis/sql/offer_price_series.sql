-- The panel's offer prices in long form, without run-of-river's.
SELECT iso, timestamp, series, price
FROM hourly_panel UNPIVOT (price FOR series IN (COLUMNS('_wavg_price$')))
WHERE series <> 'run_of_river_wavg_price'
