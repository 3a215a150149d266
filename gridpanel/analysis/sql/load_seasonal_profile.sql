-- The daily shape of every region's load around its 24-hour trend.
WITH hours AS (
    SELECT iso, region, timestamp, avg(actual_load) AS mw FROM load_feed GROUP BY ALL
), detrended AS (
    SELECT iso, region, CAST(hour(timestamp) AS INTEGER) AS hour,
           mw - (
               sum(mw) OVER around - (first_value(mw) OVER around + last_value(mw) OVER around) / 2
           ) / 24 AS deviation
    FROM hours
    WINDOW around AS (
        PARTITION BY iso, region ORDER BY timestamp
        RANGE BETWEEN INTERVAL 12 HOUR PRECEDING AND INTERVAL 12 HOUR FOLLOWING
    )
    QUALIFY count(*) OVER around = 25
)
SELECT iso, region, hour, count(*) AS n, avg(deviation) - avg(avg(deviation)) OVER series AS seasonal
FROM detrended
GROUP BY iso, region, hour
WINDOW series AS (PARTITION BY iso, region)
QUALIFY count(*) OVER series = 24
