-- Each line and its 95% confidence band at 100 feature values.
WITH lines AS (
    SELECT feature, n, slope, intercept, min(x) AS low, max(x) AS high, avg(x) AS center,
           regr_sxx(y, x) AS sxx,
           sqrt(sum((y - intercept - slope * x) ** 2) / (n - 2)) AS s
    FROM trend_pairs
    JOIN trend_fits USING (feature)
    WHERE slope IS NOT NULL AND n >= 3
    GROUP BY feature, n, slope, intercept
), grid AS (
    SELECT *, low + (high - low) * grid_index / 99 AS x,
           intercept + slope * x AS fit,
           1.96 * s * sqrt(1 / n + (x - center) ** 2 / sxx) AS margin
    FROM (SELECT *, CAST(unnest(range(100)) AS INTEGER) AS grid_index FROM lines)
)
SELECT feature, grid_index, x, fit, fit - margin AS band_low, fit + margin AS band_high
FROM grid
