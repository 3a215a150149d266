-- The mean price and summed limits per market, unit type and hour.
SELECT iso, unit_type, timestamp,
       coalesce(avg(wavg_price), 0) AS wavg_price,
       sum(economic_max) AS economic_max,
       sum(economic_min) AS economic_min,
       sum(emergency_max) AS emergency_max
FROM checked_offers
WHERE reason = 'ok'
GROUP BY iso, unit_type, timestamp
