-- Each market's mean hub price per hour.
SELECT iso, timestamp, count(lmp) AS prices, avg(lmp) AS lmp
FROM hub_price_feed
GROUP BY iso, timestamp
