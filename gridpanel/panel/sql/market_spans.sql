-- Each market's span from its first load hour to its last offer hour.
SELECT iso,
       min(timestamp) FILTER (feed = 'load') AS span_start,
       max(timestamp) FILTER (feed = 'offers') AS span_end
FROM panel_inputs
GROUP BY iso
