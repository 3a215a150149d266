-- All offers of each owner from highest to lowest price.
SELECT owner_id,
       row_number() OVER (PARTITION BY owner_id ORDER BY wavg_price DESC NULLS LAST) - 1 AS position,
       wavg_price AS price
FROM checked_offers
WHERE owner_id IS NOT NULL
