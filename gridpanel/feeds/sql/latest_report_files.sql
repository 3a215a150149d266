-- The delivery that counts for each market and name of a wind or mix report.
SELECT *,
       CASE WHEN file_name LIKE '%hwd_hist.csv' THEN 'wind' ELSE 'mix' END AS feed,
       CAST(try_strptime(file_name[:8], '%Y%m%d') AS DATE) AS report_date
FROM report_files
WHERE regexp_full_match(file_name, '\d{8}_(hwd_hist|sr_gfm)\.csv') AND report_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY iso, file_name ORDER BY received_at DESC, file_id DESC) = 1
