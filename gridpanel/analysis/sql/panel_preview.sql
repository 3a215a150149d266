-- The first five panel rows of every market.
SELECT iso,
       CAST(row_number() OVER (
           PARTITION BY iso
           ORDER BY timestamp, forecast_load NULLS FIRST, actual_load NULLS FIRST,
                    wind_gen NULLS FIRST, lmp NULLS FIRST, total NULLS FIRST,
                    wind_wavg_price NULLS FIRST, hh_price NULLS FIRST
       ) - 1 AS INTEGER) AS position,
       timestamp, forecast_load, actual_load, wind_gen, lmp, total, wind_wavg_price, hh_price
FROM hourly_panel
QUALIFY position < 5
