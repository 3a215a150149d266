-- The daily rows that count, and the archive for the hours that they lack.
WITH daily AS (
    SELECT iso, timestamp, coal, gas, hydro, nuclear, wind, other,
           coal + gas + hydro + nuclear + wind + other AS total
    FROM daily_mix_lines
    JOIN (
        SELECT iso, max(report_date) AS last_day FROM latest_report_files WHERE feed = 'mix' GROUP BY iso
    ) USING (iso)
    WHERE report_date >= DATE '2015-08-01' AND report_date < last_day
)
SELECT * FROM daily
UNION ALL
SELECT * FROM archive_fuel_totals ANTI JOIN daily USING (iso, timestamp)
WHERE timestamp < TIMESTAMP '2016-01-01'
