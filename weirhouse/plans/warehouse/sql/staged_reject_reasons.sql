WITH judged (table_name, reason) AS (
    SELECT 'stg_order', CASE
        WHEN coalesce(pay_dt, '') IN ('', 'NULL', 'null') THEN 'missing pay_dt'
        WHEN coalesce(user_id, '') IN ('', 'NULL', 'null') THEN 'missing user_id'
        WHEN coalesce(order_id, '') IN ('', 'NULL', 'null') THEN 'missing order_id'
        WHEN coalesce(barcode, '') IN ('', 'NULL', 'null') THEN 'missing barcode'
        WHEN NOT regexp_full_match(pay_dt, '(19|20)\d\d-\d\d-\d\d')
            OR try_cast(pay_dt AS DATE) IS NULL THEN 'malformed pay_dt'
        WHEN NOT regexp_full_match(quantity, '|NULL|null|-?\d{1,9}')
            THEN 'malformed quantity'
        WHEN NOT regexp_full_match(price, '|NULL|null|-?\d{1,9}(\.\d{1,4})?')
            THEN 'malformed price'
        WHEN NOT regexp_full_match(copon_discount_amount, '|NULL|null|-?\d{1,9}(\.\d{1,4})?')
            THEN 'malformed copon_discount_amount'
        WHEN NOT regexp_full_match(system_discount_amount, '|NULL|null|-?\d{1,9}(\.\d{1,4})?')
            THEN 'malformed system_discount_amount'
        WHEN NOT regexp_full_match(tax_amount, '|NULL|null|-?\d{1,9}(\.\d{1,4})?')
            THEN 'malformed tax_amount'
        WHEN NOT regexp_full_match(logistics_amount, '|NULL|null|-?\d{1,9}(\.\d{1,4})?')
            THEN 'malformed logistics_amount'
    END
    FROM stg_order
    UNION ALL
    SELECT 'stg_dau', CASE
        WHEN coalesce(rn, '') IN ('', 'NULL', 'null') THEN 'missing rn'
        WHEN coalesce(dt, '') IN ('', 'NULL', 'null') THEN 'missing dt'
        WHEN NOT regexp_full_match(dt, '(19|20)\d\d-\d\d-\d\d')
            OR try_cast(dt AS DATE) IS NULL THEN 'malformed dt'
        WHEN NOT regexp_full_match(dau, '|NULL|null|-?\d{1,9}')
            THEN 'malformed dau'
    END
    FROM stg_dau
    UNION ALL
    SELECT 'stg_event', CASE
        WHEN coalesce(event_id, '') IN ('', 'NULL', 'null') THEN 'missing event_id'
        WHEN coalesce(create_dt, '') IN ('', 'NULL', 'null') THEN 'missing create_dt'
        WHEN NOT regexp_full_match(create_dt, '(19|20)\d\d-\d\d-\d\d')
            OR try_cast(create_dt AS DATE) IS NULL THEN 'malformed create_dt'
    END
    FROM stg_event
    UNION ALL
    SELECT 'stg_inventory', CASE
        WHEN coalesce(snapshot_dt, '') IN ('', 'NULL', 'null') THEN 'missing snapshot_dt'
        WHEN coalesce(warehouse_id, '') IN ('', 'NULL', 'null') THEN 'missing warehouse_id'
        WHEN coalesce(barcode, '') IN ('', 'NULL', 'null') THEN 'missing barcode'
        WHEN NOT regexp_full_match(snapshot_dt, '(19|20)\d\d-\d\d-\d\d')
            OR try_cast(snapshot_dt AS DATE) IS NULL THEN 'malformed snapshot_dt'
        WHEN NOT regexp_full_match(stock, '|NULL|null|-?\d{1,9}')
            THEN 'malformed stock'
    END
    FROM stg_inventory
    UNION ALL
    SELECT 'stg_product', CASE
        WHEN coalesce(barcode, '') IN ('', 'NULL', 'null') THEN 'missing barcode'
    END
    FROM stg_product
    UNION ALL
    SELECT 'stg_show', CASE
        WHEN coalesce(show_id, '') IN ('', 'NULL', 'null') THEN 'missing show_id'
    END
    FROM stg_show
)
SELECT table_name, reason, count(*) AS line_count
FROM judged
WHERE reason IS NOT NULL
GROUP BY table_name, reason
