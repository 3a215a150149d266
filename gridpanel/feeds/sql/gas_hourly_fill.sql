-- The latest quote at or before every hour between a market's first and last quote.
SELECT hours.iso, hours.timestamp, quotes.date AS quote_date, quotes.hh_price
FROM (
    SELECT iso, unnest(generate_series(min(date), max(date), INTERVAL 1 HOUR)) AS timestamp
    FROM gas_price_feed
    GROUP BY iso
) AS hours
ASOF JOIN gas_price_feed AS quotes
    ON hours.iso = quotes.iso AND hours.timestamp >= CAST(quotes.date AS TIMESTAMP)
