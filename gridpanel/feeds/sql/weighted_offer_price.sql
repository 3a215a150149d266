-- Every offer with its capacity-weighted price.
SELECT iso, unit_id, unit_type, timestamp, total_mw, wavg_price
FROM checked_offers
