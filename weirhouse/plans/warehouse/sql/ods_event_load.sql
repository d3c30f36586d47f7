SELECT
    line_seq,
    try_cast(create_dt AS DATE) AS dw_dt,
    stg_event.create_dt || 'T00:00:00+0000' AS dw_ts,
    event_id AS dw_src_id,
    event_id,
    if(type_name IN ('', 'NULL', 'null'), NULL, type_name) AS type_name,
    if(event_name IN ('', 'NULL', 'null'), NULL, event_name) AS event_name,
    try_cast(create_dt AS DATE) AS create_dt
FROM stg_event
WHERE event_id NOT IN ('', 'NULL', 'null')
    AND regexp_full_match(create_dt, '(19|20)\d\d-\d\d-\d\d')
    AND try_cast(create_dt AS DATE) IS NOT NULL
