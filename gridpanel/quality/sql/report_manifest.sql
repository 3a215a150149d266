-- The files that each market should have delivered over its run of days.
WITH years AS (
    SELECT DISTINCT iso, as_of, make_date(year(day), 12, 31) AS year_end FROM date_spine
), due (iso, feed, report_date, pattern) AS (
    SELECT iso, 'lmp', day, '%Y%m%d_rt_lmp_final.csv' FROM date_spine
    UNION ALL SELECT iso, 'offers', day, '%Y%m%d_da_co.csv' FROM date_spine
    UNION ALL SELECT iso, 'mix', day, '%Y%m%d_sr_gfm.csv' FROM date_spine
              WHERE day >= DATE '2015-08-01' AND day <> as_of
    UNION ALL SELECT iso, 'load', least(year_end, as_of), '%Y%m%d_rfal_hist.xls' FROM years
    UNION ALL SELECT iso, 'wind', least(year_end, as_of), '%Y%m%d_hwd_hist.csv' FROM years
    UNION ALL SELECT iso, 'mix_archive', year_end, 'Historical_Gen_Fuel_Mix_%Y.xls' FROM years
              WHERE year(year_end) < 2016
)
SELECT iso,
       replace(replace(pattern, '%Y', strftime(report_date, '%Y')), '%m%d', strftime(report_date, '%m%d'))
           AS file_name,
       feed, report_date
FROM due
