-- The runs of hours within a market's span that an input lacks.
WITH hours AS (
    SELECT iso, unnest(generate_series(span_start, span_end, INTERVAL 1 HOUR)) AS timestamp
    FROM market_spans
), expected AS (
    SELECT *, unnest(['load', 'wind', 'lmp', 'mix', 'offers', 'gas']) AS feed FROM hours
), lacking AS (
    SELECT *,
           timestamp - to_hours(row_number() OVER (PARTITION BY iso, feed ORDER BY timestamp)) AS run
    FROM expected ANTI JOIN panel_inputs USING (feed, iso, timestamp)
)
SELECT iso, feed, min(timestamp) AS gap_start, max(timestamp) AS gap_end, count(*) AS hours
FROM lacking
GROUP BY iso, feed, run
