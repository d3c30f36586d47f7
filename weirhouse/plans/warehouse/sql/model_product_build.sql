-- uses: ods_product_merge, keyword_dictionary_merge
SELECT
    p.dw_id, dw_src_id, dw_first_dt, dw_first_ts, dw_latest_dt, dw_latest_ts,
    broad.dw_id AS category_1_dw_id, category_1 AS category_1_dw_src_id,
    narrow.dw_id AS category_2_dw_id, category_2 AS category_2_dw_src_id,
    barcode, product_name
FROM ods_product_merge p
JOIN keyword_dictionary_merge broad ON broad.dw_keyword = category_1
JOIN keyword_dictionary_merge narrow ON narrow.dw_keyword = category_2
