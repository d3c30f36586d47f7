-- uses: product_deltas
-- arg_max skips nulls, so each attribute is the last one that a load gave.
SELECT
    row_number() OVER (ORDER BY min(load_ts), barcode) AS dw_id,
    barcode AS dw_src_id,
    min(load_ts)::DATE AS dw_first_dt,
    strftime(min(load_ts), '%Y-%m-%dT%H:%M:%S+0000') AS dw_first_ts,
    min(load_ts)::DATE AS dw_latest_dt,
    strftime(min(load_ts), '%Y-%m-%dT%H:%M:%S+0000') AS dw_latest_ts,
    barcode,
    arg_max(product_name, load_ts) AS product_name,
    arg_max(category_1, load_ts) AS category_1,
    arg_max(category_2, load_ts) AS category_2
FROM product_deltas
GROUP BY barcode
