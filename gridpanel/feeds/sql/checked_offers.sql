-- Every raw offer with its time, its weighted price and the reason it is unusable, if any.
SELECT *,
       CASE WHEN regexp_matches(trim(begin_time), '^\d{1,2}/\d{1,2}/\d{4} \d')
            THEN try_strptime(trim(begin_time), ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M'])
       END AS timestamp,
       list_count(mws) AS segments,
       coalesce(list_sum(mws), 0) AS total_mw,
       coalesce(list_sum([prices[n] * mws[n] FOR n IN range(1, 11)]), 0)
           / nullif(total_mw, 0) AS wavg_price,
       CASE WHEN timestamp IS NULL THEN 'bad_date'
            WHEN unit_type IS NULL THEN 'missing_value'
            ELSE 'ok' END AS reason
FROM (
    SELECT iso, report_date, received_at, unit_id, owner_id, unit_type, begin_time,
           economic_max, economic_min, emergency_max,
           list_value(*COLUMNS('^price\d+$')) AS prices,
           list_value(*COLUMNS('^mw\d+$')) AS mws
    FROM da_offers
)
