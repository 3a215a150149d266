-- The 15 units with the highest mean offer price per unit type and year.
SELECT unit_type, year,
       CAST(row_number() OVER (
           PARTITION BY unit_type, year ORDER BY avg(wavg_price) DESC, unit_id
       ) AS INTEGER) AS rank,
       unit_id, avg(wavg_price) AS mean_price, count(*) AS offers
FROM (SELECT *, CAST(year(timestamp) AS INTEGER) AS year FROM checked_offers)
WHERE reason = 'ok' AND wavg_price IS NOT NULL
GROUP BY unit_type, year, unit_id
QUALIFY rank <= 15
