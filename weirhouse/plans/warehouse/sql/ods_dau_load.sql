SELECT
    try_cast(dt AS DATE) AS dw_dt,
    stg_dau.dt || 'T00:00:00+0000' AS dw_ts,
    rn AS dw_src_id,
    try_cast(dt AS DATE) AS dt,
    try_cast(dau AS INTEGER) AS dau
FROM stg_dau
WHERE rn NOT IN ('', 'NULL', 'null')
    AND regexp_full_match(dt, '(19|20)\d\d-\d\d-\d\d') AND try_cast(dt AS DATE) IS NOT NULL
    AND regexp_full_match(if(dau IN ('', 'NULL', 'null'), NULL, dau), '-?\d{1,9}') IS NOT FALSE
