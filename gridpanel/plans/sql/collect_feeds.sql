-- Each feed's size, time range and control sum per market.
SELECT feed, iso, count(*) AS row_count,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp, sum(value) AS value_sum
FROM feed_values
GROUP BY feed, iso
