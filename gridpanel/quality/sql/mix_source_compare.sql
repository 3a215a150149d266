-- Daily mix figures against the archive's, where both have one.
WITH daily AS (
    UNPIVOT (FROM daily_mix_scan) ON coal, gas, hydro, nuclear, wind, other INTO NAME fuel VALUE mw
), archive AS (
    UNPIVOT (FROM archive_fuel_totals) ON coal, gas, hydro, nuclear, wind, other INTO NAME fuel VALUE mw
)
SELECT iso, CAST(date_trunc('month', timestamp) AS DATE) AS month, fuel,
       count(*) AS pairs,
       sum(daily.mw) AS daily_mw,
       sum(archive.mw) AS archive_mw,
       max(abs(daily.mw - archive.mw)) AS max_abs_diff
FROM daily
JOIN archive USING (iso, timestamp, fuel)
GROUP BY ALL
