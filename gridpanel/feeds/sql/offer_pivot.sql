-- Control totals for each column of the wide offer table.
SELECT regexp_replace(lower(technology || '_' || measure), '[^a-z0-9]+', '_', 'g') AS column_name,
       count(*) AS filled_rows,
       (SELECT count(DISTINCT (iso, timestamp)) FROM offer_feed) - count(*) AS null_rows,
       sum(value) AS value_sum
FROM decode_technology
UNPIVOT (value FOR measure IN (wavg_price, economic_max, economic_min, emergency_max))
GROUP BY column_name
