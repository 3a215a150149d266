-- Each unit's line of its offer prices on the gas price in force.
SELECT iso, unit_id, count(*) AS n, avg(wavg_price) AS mean_price,
       CASE WHEN min(hh_price) < max(hh_price) THEN regr_slope(wavg_price, hh_price) END AS slope,
       CASE WHEN min(hh_price) < max(hh_price) THEN regr_intercept(wavg_price, hh_price) END AS intercept
FROM checked_offers
JOIN gas_hourly_fill USING (iso, timestamp)
WHERE reason = 'ok' AND wavg_price IS NOT NULL AND hh_price IS NOT NULL
GROUP BY iso, unit_id
