-- The wind offer price, marked by the side of 2016-07-01 that it lies on.
SELECT iso, timestamp,
       CASE WHEN timestamp < TIMESTAMP '2016-07-01' THEN 'train' ELSE 'test' END AS split,
       wind_wavg_price AS label
FROM hourly_panel
