-- At every price of an hour, the sum over units of the most that each offers up to that price.
WITH segments AS (
    SELECT *
    FROM (
        SELECT iso, timestamp, unit_id, unit_type, unnest(prices) AS price, unnest(mws) AS mw
        FROM (
            SELECT * FROM checked_offers WHERE reason = 'ok'
            QUALIFY received_at = max(received_at) OVER (PARTITION BY iso, unit_id, timestamp)
        )
    )
    WHERE price IS NOT NULL AND mw > 0
),
unit_supplies AS (
    SELECT steps.iso, steps.timestamp, steps.price, max(mw) AS most,
           max(if(unit_type = 61, mw, 0)) AS most_wind
    FROM (SELECT DISTINCT iso, timestamp, price FROM segments) AS steps
    JOIN segments AS offered
      ON offered.iso = steps.iso AND offered.timestamp = steps.timestamp
     AND offered.price <= steps.price
    GROUP BY steps.iso, steps.timestamp, steps.price, unit_id
)
SELECT iso, timestamp, row_number() OVER (PARTITION BY iso, timestamp ORDER BY price) - 1 AS position,
       price, sum(most) AS supply_mw, sum(most_wind) AS wind_mw
FROM unit_supplies
GROUP BY iso, timestamp, price
