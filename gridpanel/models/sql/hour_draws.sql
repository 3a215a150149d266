-- The repeatable random number of every distinct panel hour.
SELECT DISTINCT iso, timestamp,
       CAST('0x' || md5('7:' || iso || ':' || strftime(timestamp, '%Y-%m-%d %H:%M:%S'))[:8] AS BIGINT)
           AS draw
FROM hourly_panel
