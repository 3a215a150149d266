-- The trimmed cells of every non-blank line of those deliveries. Lines count from 0.
SELECT file_id, iso, file_name, feed, report_date, line_count, line_number,
       [trim(trim(cell, '"'))
        FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
FROM (
    SELECT * EXCLUDE (lines),
           len(lines) AS line_count,
           unnest(range(len(lines))) AS line_number,
           unnest(lines) AS line
    FROM (
        SELECT * EXCLUDE (body),
               [line FOR line IN regexp_split_to_array(body, '\r?\n')
                IF regexp_matches(line, '\S')] AS lines
        FROM latest_report_files
    )
)
