-- Each market's wind offer price as trend, 720-row seasonal pattern and remainder.
WITH numbered AS (
    SELECT iso, row_number() OVER (PARTITION BY iso ORDER BY timestamp) - 1 AS position,
           timestamp, wind_wavg_price AS observed
    FROM hourly_panel
    WHERE wind_wavg_price IS NOT NULL
), trended AS (
    SELECT *, position % 720 AS phase,
           CASE WHEN count(*) OVER around = 721 THEN (
               sum(observed) OVER around
               - (first_value(observed) OVER around + last_value(observed) OVER around) / 2
           ) / 720 END AS trend
    FROM numbered
    WINDOW around AS (PARTITION BY iso ORDER BY position ROWS BETWEEN 360 PRECEDING AND 360 FOLLOWING)
), phases AS (
    SELECT iso, phase,
           CASE WHEN sum(count(*)) OVER market >= 1440
                THEN avg(observed - trend) - avg(avg(observed - trend)) OVER market END AS seasonal
    FROM trended
    GROUP BY iso, phase
    WINDOW market AS (PARTITION BY iso)
)
SELECT iso, position, timestamp, observed, trend, seasonal, observed - trend - seasonal AS resid
FROM trended
JOIN phases USING (iso, phase)
