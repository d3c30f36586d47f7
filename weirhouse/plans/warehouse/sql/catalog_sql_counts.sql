SELECT 'stg_order' AS table_name, count(*) AS row_count FROM stg_order
UNION ALL SELECT 'stg_product', count(*) FROM stg_product
UNION ALL SELECT 'stg_show', count(*) FROM stg_show
UNION ALL SELECT 'stg_event', count(*) FROM stg_event
UNION ALL SELECT 'stg_inventory', count(*) FROM stg_inventory
UNION ALL SELECT 'stg_dau', count(*) FROM stg_dau
