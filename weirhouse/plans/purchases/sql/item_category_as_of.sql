-- uses: purchase_items, product_deltas
WITH after_load AS (
    SELECT
        loads.barcode, loads.load_ts,
        arg_max(d.category_1, d.load_ts) AS category_1,
        arg_max(d.category_2, d.load_ts) AS category_2
    FROM product_deltas loads
    JOIN product_deltas d ON d.barcode = loads.barcode AND d.load_ts <= loads.load_ts
    GROUP BY ALL
), changes AS (
    FROM after_load
    QUALIFY [category_1, category_2]
        IS DISTINCT FROM lag([category_1, category_2]) OVER (PARTITION BY barcode ORDER BY load_ts)
), versions AS (
    SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY load_ts)::INTEGER AS version_no FROM changes
)
SELECT
    user_id, dw_dt, product_dw_id, order_id, revenue,
    version_no, load_ts::DATE AS valid_from_dt, category_1, category_2,
    coalesce(category_1 != category_1_dw_src_id OR category_2 != category_2_dw_src_id, true) AS restated
FROM purchase_items i
LEFT JOIN versions v ON v.barcode = i.barcode AND load_ts::DATE <= dw_dt
QUALIFY row_number() OVER (PARTITION BY line_seq ORDER BY version_no DESC) = 1
