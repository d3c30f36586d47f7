-- uses: purchase_items
SELECT
    dw_dt, category_1_dw_id, category_1_dw_src_id AS category_1,
    count(*) AS item_cnt,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(revenue), 0) AS revenue
FROM purchase_items
GROUP BY dw_dt, category_1_dw_id, category_1_dw_src_id
