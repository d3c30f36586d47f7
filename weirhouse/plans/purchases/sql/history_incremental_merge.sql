-- uses: ods_order_load, purchase_items
WITH sides AS (
    SELECT
        o.user_id, dw_dt, o.barcode, o.order_id,
        bool_or(load_dt <= DATE '2016-06-30') AS was_stored,
        bool_or(load_dt > DATE '2016-06-30') AS came_later
    FROM ods_order_load o
    JOIN stg_order USING (line_seq)
    GROUP BY ALL
)
SELECT
    user_id,
    count(DISTINCT dw_dt) AS day_count,
    count(DISTINCT (dw_dt, product_dw_id)) AS product_count,
    count(*) AS item_count,
    coalesce(sum(revenue), 0) AS revenue,
    count(*) FILTER (came_later AND NOT was_stored) AS added_items,
    count(*) FILTER (came_later AND was_stored) AS overlapping_items
FROM purchase_items
JOIN sides USING (user_id, dw_dt, barcode, order_id)
GROUP BY user_id
