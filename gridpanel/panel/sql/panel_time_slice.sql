-- The panel's main columns from 2015-08-01 through the whole of 2016-07-01.
SELECT iso, timestamp, actual_load, forecast_error, lmp, wind_wavg_price, hh_price, peak, wind_share
FROM hourly_panel
WHERE CAST(timestamp AS DATE) BETWEEN DATE '2015-08-01' AND DATE '2016-07-01'
