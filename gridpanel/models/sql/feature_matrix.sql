-- One row per complete observation and feature.
SELECT iso, timestamp, split, label, feature, value
FROM observation_cells
