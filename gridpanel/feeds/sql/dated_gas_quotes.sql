-- Every raw gas row with its date, null if it is unreadable.
SELECT *,
       CASE WHEN regexp_full_match(trim(quote_date), '\d{4}-\d\d-\d\d|\d{1,2}/\d{1,2}/\d{4}')
            THEN CAST(try_strptime(trim(quote_date), ['%Y-%m-%d', '%m/%d/%Y']) AS DATE) END AS date
FROM gas_quotes
