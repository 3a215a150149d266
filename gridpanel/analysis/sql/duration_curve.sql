-- Each market's wind offer prices from highest to lowest.
SELECT iso,
       row_number() OVER (PARTITION BY iso ORDER BY wind_wavg_price DESC NULLS LAST) - 1 AS position,
       wind_wavg_price AS price
FROM hourly_panel
