-- Each trend feature's value beside the wind offer price, in hours without a price spike.
SELECT feature, x, y
FROM (SELECT *, wind_wavg_price AS y FROM hourly_panel WHERE lmp < 150)
UNPIVOT (x FOR feature IN (wind, coal, gas, nuclear, hydro, hh_price, COLUMNS('_wavg_price$')))
WHERE y IS NOT NULL AND feature <> 'run_of_river_wavg_price'
