-- The number of rows in each exploration table.
SELECT 'panel_preview' AS output, count(*) AS row_count FROM panel_preview
UNION ALL SELECT 'panel_describe', count(*) FROM panel_describe
UNION ALL SELECT 'offer_price_series', count(*) FROM offer_price_series
UNION ALL SELECT 'trend_fits', count(*) FROM trend_fits
UNION ALL SELECT 'trend_band', count(*) FROM trend_band
UNION ALL SELECT 'duration_curve', count(*) FROM duration_curve
