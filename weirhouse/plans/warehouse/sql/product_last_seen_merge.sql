-- uses: product_deltas, ods_product_merge
SELECT
    dw_id, dw_src_id, dw_first_ts,
    strftime(seen, '%Y-%m-%dT%H:%M:%S+0000') AS dw_latest_ts,
    seen::DATE AS dw_latest_dt,
    product_name, category_1, category_2
FROM ods_product_merge
JOIN (SELECT barcode, max(load_ts) AS seen FROM product_deltas GROUP BY barcode) USING (barcode)
