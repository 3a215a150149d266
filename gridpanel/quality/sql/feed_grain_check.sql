-- The hours that a feed holds more than once.
SELECT feed, iso, member, timestamp, count(*) AS row_count, count(DISTINCT figures) AS variants
FROM (
    SELECT 'load' AS feed, iso, region AS member, timestamp, [forecast_load, actual_load] AS figures
    FROM load_feed
    UNION ALL SELECT 'lmp', iso, node, timestamp, [lmp] FROM hub_price_feed
    UNION ALL SELECT 'wind', iso, '', timestamp, [wind_gen] FROM wind_feed
    UNION ALL SELECT 'mix', iso, '', timestamp, [coal, gas, hydro, nuclear, wind, other, total]
              FROM generation_mix_feed
)
GROUP BY feed, iso, member, timestamp
HAVING count(*) > 1
