-- Each fuel's monthly energy and share, every complete hour counted once.
WITH fuel_hours AS (
    SELECT iso, timestamp, CAST(date_trunc('month', timestamp) AS DATE) AS month, fuel, avg(mw) AS mw
    FROM generation_mix_feed UNPIVOT (mw FOR fuel IN (coal, gas, hydro, nuclear, wind, other))
    WHERE total IS NOT NULL
    GROUP BY ALL
)
SELECT iso, month, fuel, count(*) AS hours, sum(mw) AS mwh,
       sum(mw) / nullif(sum(sum(mw)) OVER (PARTITION BY iso, month), 0) AS share
FROM fuel_hours
GROUP BY iso, month, fuel
