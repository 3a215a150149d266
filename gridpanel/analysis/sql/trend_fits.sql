-- The least-squares line of the wind offer price on each feature.
SELECT feature, count(*) AS n,
       CASE WHEN max(x) - min(x) >= 1e-9 THEN regr_slope(y, x) END AS slope,
       CASE WHEN max(x) - min(x) >= 1e-9 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN least(max(x) - min(x), max(y) - min(y)) >= 1e-9 THEN corr(y, x) ** 2 END AS r2
FROM trend_pairs
GROUP BY feature
