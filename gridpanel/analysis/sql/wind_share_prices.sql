-- Mean prices by band of wind's share of the load.
SELECT iso, peak, CAST(floor(wind_share * 20) AS BIGINT) AS band,
       count(*) AS n,
       avg(lmp) AS mean_lmp,
       avg(wind_wavg_price) AS mean_wind_offer,
       count(*) FILTER (lmp < 0) AS negative_rows
FROM hourly_panel
WHERE wind_share IS NOT NULL
GROUP BY ALL
