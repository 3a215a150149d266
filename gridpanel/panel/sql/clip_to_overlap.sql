-- The input rows within their market's span.
SELECT feed, iso, timestamp, value
FROM panel_inputs
JOIN market_spans USING (iso)
WHERE timestamp BETWEEN span_start AND span_end
