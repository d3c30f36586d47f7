SELECT
    concat('p_date=', snapshot_dt, '/p_warehouse=', warehouse_id) AS prt_path,
    line_seq,
    nullif(COLUMNS(* EXCLUDE (line_seq)), '')
FROM stg_inventory
