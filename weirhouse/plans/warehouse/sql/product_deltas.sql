SELECT
    load_ts, barcode,
    if(product_name IN ('', 'NULL', 'null'), NULL, product_name) AS product_name,
    if(category_1 IN ('', 'NULL', 'null'), NULL, category_1) AS category_1,
    if(category_2 IN ('', 'NULL', 'null'), NULL, category_2) AS category_2
FROM stg_product
WHERE barcode NOT IN ('', 'NULL', 'null')
QUALIFY line_seq = max(line_seq) OVER (PARTITION BY load_ts, barcode)
