WITH fields(table_name, field_name, field_type, texts) AS (
    SELECT 'stg_order', 'pay_dt', 'date', list(pay_dt) FROM stg_order
    UNION ALL SELECT 'stg_order', 'quantity', 'integer', list(quantity) FROM stg_order
    UNION ALL SELECT 'stg_order', 'price', 'amount', list(price) FROM stg_order
    UNION ALL SELECT 'stg_order', 'copon_discount_amount', 'amount', list(copon_discount_amount)
        FROM stg_order
    UNION ALL SELECT 'stg_order', 'system_discount_amount', 'amount', list(system_discount_amount)
        FROM stg_order
    UNION ALL SELECT 'stg_order', 'tax_amount', 'amount', list(tax_amount) FROM stg_order
    UNION ALL SELECT 'stg_order', 'logistics_amount', 'amount', list(logistics_amount) FROM stg_order
    UNION ALL SELECT 'stg_inventory', 'snapshot_dt', 'date', list(snapshot_dt) FROM stg_inventory
    UNION ALL SELECT 'stg_inventory', 'stock', 'integer', list(stock) FROM stg_inventory
    UNION ALL SELECT 'stg_dau', 'dt', 'date', list(dt) FROM stg_dau
    UNION ALL SELECT 'stg_dau', 'dau', 'integer', list(dau) FROM stg_dau
    UNION ALL SELECT 'stg_event', 'create_dt', 'date', list(create_dt) FROM stg_event
), classed AS (
    SELECT
        table_name, field_name,
        CASE
            WHEN text IS NULL THEN 'null'
            WHEN text IN ('', 'NULL', 'null') THEN 'token'
            WHEN field_type = 'date' AND regexp_full_match(text, '(19|20)\d\d-\d\d-\d\d')
                AND try_cast(text AS DATE) IS NOT NULL THEN 'valid'
            WHEN field_type = 'integer' AND regexp_full_match(text, '-?\d{1,9}') THEN 'valid'
            WHEN field_type = 'amount' AND regexp_full_match(text, '-?\d{1,9}(\.\d{1,4})?')
                THEN 'valid'
            ELSE 'malformed'
        END AS class
    FROM (SELECT table_name, field_name, field_type, unnest(texts) AS text FROM fields)
)
SELECT
    table_name, field_name, field_type,
    count(*) FILTER (class = 'null') AS null_count,
    count(*) FILTER (class = 'token') AS token_count,
    count(*) FILTER (class = 'valid') AS valid_count,
    count(*) FILTER (class = 'malformed') AS malformed_count
FROM (SELECT * EXCLUDE (texts) FROM fields)
LEFT JOIN classed USING (table_name, field_name)
GROUP BY table_name, field_name, field_type
