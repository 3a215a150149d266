-- Every raw archive row with its day and the reason it is unusable, if any.
SELECT *,
       CASE WHEN regexp_full_match(trim(market_date), '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(market_date AS DATE) END AS day,
       CASE WHEN day IS NULL THEN 'bad_date'
            WHEN hour_ending IS NULL OR hour_ending NOT BETWEEN 1 AND 24 THEN 'bad_hour'
            WHEN fuel_type IS NULL THEN 'missing_value'
            ELSE 'ok' END AS reason
FROM fuel_archive
