-- uses: ods_order_load, model_product_build, history_items
SELECT
    load_dt,
    count(*) AS staged_lines,
    count(*) FILTER (o.line_seq IS NULL) AS quarantined_lines,
    count(*) FILTER (o.line_seq IS NOT NULL AND p.dw_id IS NULL) AS unmatched_lines,
    count(*) FILTER (p.dw_id IS NOT NULL AND i.line_seq IS NULL) AS superseded_lines,
    count(i.line_seq) AS kept_lines
FROM stg_order s
LEFT JOIN ods_order_load o ON o.line_seq = s.line_seq
LEFT JOIN model_product_build p ON p.barcode = o.barcode
LEFT JOIN history_items i ON i.line_seq = s.line_seq
GROUP BY load_dt
