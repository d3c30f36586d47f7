SELECT
    line_seq,
    try_cast(snapshot_dt AS DATE) AS dw_dt,
    stg_inventory.snapshot_dt || 'T00:00:00+0000' AS dw_ts,
    json_object('warehouse_id', warehouse_id, 'barcode', barcode)::VARCHAR AS dw_src_id,
    try_cast(snapshot_dt AS DATE) AS snapshot_dt,
    warehouse_id, barcode,
    try_cast(stock AS INTEGER) AS stock
FROM stg_inventory
WHERE warehouse_id NOT IN ('', 'NULL', 'null') AND barcode NOT IN ('', 'NULL', 'null')
    AND regexp_full_match(snapshot_dt, '(19|20)\d\d-\d\d-\d\d')
    AND try_cast(snapshot_dt AS DATE) IS NOT NULL
    AND regexp_full_match(if(stock IN ('', 'NULL', 'null'), NULL, stock), '-?\d{1,9}') IS NOT FALSE
