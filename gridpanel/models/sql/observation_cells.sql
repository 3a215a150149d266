-- Every feature value of the complete observations, which are numbered to tell repeats apart.
WITH candidates AS (
    SELECT observation, iso, timestamp, label, feature, value
    FROM (
        SELECT *, row_number() OVER () AS observation, wind_wavg_price AS label,
               hour(timestamp) AS hour, month(timestamp) AS month
        FROM hourly_panel
    )
    UNPIVOT INCLUDE NULLS (value FOR feature IN (
        actual_load, forecast_load, forecast_error, coal, gas, hydro, nuclear, wind, other,
        hh_price, peak, lmp, hour, month, COLUMNS('_(wavg_price|economic_max|economic_min)$')
    ))
    WHERE feature NOT LIKE 'run_of_river%'
      AND feature NOT IN ('wind_wavg_price', 'combined_cycle_aggregate_wavg_price')
), chosen AS (
    SELECT * FROM candidates
    QUALIFY NOT regexp_matches(feature, '_(wavg_price|economic_max|economic_min)$')
         OR avg(CAST(value IS NULL AS INTEGER)) OVER (PARTITION BY feature) <= 0.5
)
SELECT observation, iso, timestamp, draw,
       CASE WHEN draw < 2 ** 30 THEN 'test' ELSE 'train' END AS split,
       label, feature, value
FROM chosen
JOIN hour_draws USING (iso, timestamp)
WHERE label IS NOT NULL
QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY observation)
