-- The rows of the panel's six inputs before they are matched.
SELECT 'load' AS feed, iso, timestamp, actual_load AS value FROM load_feed WHERE region = iso
UNION ALL SELECT 'wind', iso, timestamp, wind_gen FROM wind_feed
UNION ALL SELECT 'lmp', iso, timestamp, lmp FROM mean_hub_price
UNION ALL SELECT 'mix', iso, timestamp, total FROM generation_mix_feed
UNION ALL SELECT 'offers', iso, timestamp, wind_wavg_price FROM wide_offers
UNION ALL SELECT 'gas', iso, timestamp, hh_price FROM gas_hourly_fill
