-- The correlation of every pair of numeric panel columns. A row of nulls keeps them all listed.
WITH cells AS MATERIALIZED (
    SELECT line, column_name, value
    FROM (
        SELECT row_number() OVER () AS line, * FROM hourly_panel
        UNION ALL BY NAME SELECT 0 AS line
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line, iso, timestamp))))
    WHERE value IS NOT NULL OR line = 0
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value) AS n,
       CASE WHEN max(a.value) - min(a.value) >= 1e-9 AND max(b.value) - min(b.value) >= 1e-9
            THEN corr(a.value, b.value) END AS correlation
FROM cells AS a JOIN cells AS b ON a.line = b.line AND a.column_name < b.column_name
GROUP BY ALL
