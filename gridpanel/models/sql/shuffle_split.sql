-- The panel hours in the order of their draws, the first quarter held out.
SELECT *, row_number() OVER (ORDER BY draw, iso, timestamp) - 1 AS position,
       CASE WHEN position < ceil(count(*) OVER () / 4) THEN 'test' ELSE 'train' END AS split
FROM hour_draws
