-- The archives summed per market and hour, with a column per fuel.
SELECT *, coal + gas + hydro + nuclear + wind + other AS total
FROM (
    SELECT iso, day + to_hours(hour_ending - 1) AS timestamp,
           sum(mw) FILTER (fuel_type = 'COAL') AS coal,
           sum(mw) FILTER (fuel_type = 'GAS') AS gas,
           sum(mw) FILTER (fuel_type = 'HYDRO') AS hydro,
           sum(mw) FILTER (fuel_type = 'NUCLEAR') AS nuclear,
           sum(mw) FILTER (fuel_type = 'WIND') AS wind,
           sum(mw) FILTER (fuel_type = 'OTHER') AS other
    FROM checked_archive_rows
    WHERE reason = 'ok'
    GROUP BY ALL
)
