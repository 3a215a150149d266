-- All raw rows counted by table, market and reason.
SELECT source, iso, reason, count(*) AS row_count
FROM (
    SELECT 'da_offers' AS source, iso, reason FROM checked_offers
    UNION ALL SELECT 'load_history', iso, reason FROM checked_load_rows
    UNION ALL SELECT 'fuel_archive', iso, reason FROM checked_archive_rows
    UNION ALL SELECT 'gas_quotes', iso, if(date IS NULL, 'bad_date', 'ok') FROM dated_gas_quotes
)
GROUP BY ALL
