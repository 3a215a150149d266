-- Each expected report with its status and its number of usable rows.
WITH found (iso, feed, report_date, usable) AS (
    SELECT iso, 'lmp', report_date, node IS NOT NULL AND lmp_type IS NOT NULL FROM node_prices
    UNION ALL SELECT iso, 'offers', report_date, reason = 'ok' FROM checked_offers
    UNION ALL SELECT iso, 'load', report_date, reason = 'ok' FROM checked_load_rows
    UNION ALL SELECT iso, 'mix_archive', make_date(archive_year, 12, 31), reason = 'ok'
              FROM checked_archive_rows
    UNION ALL SELECT iso, feed, report_date, false FROM latest_report_files
    UNION ALL SELECT iso, 'wind', report_date, true FROM wind_lines
    UNION ALL SELECT iso, 'mix', report_date, true FROM daily_mix_lines
)
SELECT iso, file_name, feed,
       CASE WHEN count(usable) = 0 THEN 'missing'
            WHEN bool_or(usable) THEN 'ok'
            ELSE 'malformed' END AS status,
       count(*) FILTER (usable) AS usable_rows
FROM report_manifest
LEFT JOIN found USING (iso, feed, report_date)
GROUP BY iso, file_name, feed
