-- Every raw load row with its timestamp and the reason it is unusable, if any.
SELECT *,
       day + to_hours(CAST(hour AS BIGINT) - 1) AS timestamp,
       CASE WHEN day IS NULL THEN 'bad_date'
            WHEN hour IS NULL THEN 'bad_hour'
            WHEN region IS NULL OR forecast_load IS NULL OR actual_load IS NULL THEN 'missing_value'
            ELSE 'ok' END AS reason
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(trim(market_day), '\d{1,2}/\d{1,2}/\d{4}')
                THEN try_strptime(trim(market_day), '%m/%d/%Y') END AS day,
           CASE WHEN list_contains(range(1, 25), TRY_CAST(hour_ending AS DOUBLE))
                THEN TRY_CAST(hour_ending AS DOUBLE) END AS hour
    FROM load_history
)
