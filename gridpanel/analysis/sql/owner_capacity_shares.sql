-- Each owner's offered energy per month, and its share of the market's.
SELECT iso, month, owner_id,
       count(DISTINCT unit_id) AS units,
       count(*) AS offers,
       sum(economic_max) AS offered_mwh,
       sum(economic_max) / nullif(sum(sum(economic_max)) OVER (PARTITION BY iso, month), 0) AS share
FROM (SELECT *, CAST(date_trunc('month', timestamp) AS DATE) AS month FROM checked_offers)
WHERE reason = 'ok'
GROUP BY iso, month, owner_id
QUALIFY owner_id IS NOT NULL
