-- The quote that counts for each market and trading day.
SELECT iso, date, hh_price
FROM dated_gas_quotes
WHERE date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY iso, date ORDER BY received_at DESC, hh_price DESC NULLS LAST
) = 1
