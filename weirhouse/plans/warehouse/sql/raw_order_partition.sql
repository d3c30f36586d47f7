SELECT
    'p_date=' || coalesce(pay_dt, '') AS prt_path,
    line_seq,
    nullif(COLUMNS(* EXCLUDE (line_seq, load_dt)), '')
FROM stg_order
