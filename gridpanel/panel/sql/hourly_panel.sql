-- The hours that all six feeds cover.
SELECT iso, timestamp, forecast_load, actual_load,
       forecast_load - actual_load AS forecast_error,
       wind_gen, lmp, coal, gas, hydro, nuclear, wind, other, total,
       offers.* EXCLUDE (iso, timestamp),
       hh_price,
       CAST(hour(timestamp) BETWEEN 7 AND 21 AS INTEGER) AS peak,
       wind_gen / nullif(actual_load, 0) AS wind_share
FROM load_feed
JOIN wind_feed USING (iso, timestamp)
JOIN mean_hub_price USING (iso, timestamp)
JOIN generation_mix_feed USING (iso, timestamp)
JOIN wide_offers AS offers USING (iso, timestamp)
JOIN gas_hourly_fill USING (iso, timestamp)
WHERE region = iso
