-- The main value of every row of the six feeds.
SELECT 'load' AS feed, iso, timestamp, actual_load AS value FROM load_feed
UNION ALL SELECT 'wind', iso, timestamp, wind_gen FROM wind_feed
UNION ALL SELECT 'lmp', iso, timestamp, lmp FROM hub_price_feed
UNION ALL SELECT 'mix', iso, timestamp, total FROM generation_mix_feed
UNION ALL SELECT 'offers', iso, timestamp, wavg_price FROM offer_feed
UNION ALL SELECT 'gas', iso, CAST(date AS TIMESTAMP), hh_price FROM gas_price_feed
