-- uses: product_deltas
WITH after_load AS (
    SELECT
        loads.load_ts,
        arg_max(category_1, d.load_ts) AS category_1,
        arg_max(category_2, d.load_ts) AS category_2
    FROM (SELECT DISTINCT load_ts FROM product_deltas) loads
    JOIN product_deltas d ON d.load_ts <= loads.load_ts
    GROUP BY loads.load_ts, barcode
)
SELECT row_number() OVER (ORDER BY min(load_ts), dw_keyword) AS dw_id, dw_keyword
FROM (SELECT load_ts, unnest([category_1, category_2]) AS dw_keyword FROM after_load)
WHERE dw_keyword IS NOT NULL
GROUP BY dw_keyword
