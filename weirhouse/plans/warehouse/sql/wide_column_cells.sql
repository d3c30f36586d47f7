WITH lines AS (SELECT * FROM stg_product WHERE barcode NOT IN ('', 'NULL', 'null'))
SELECT
    barcode AS row_key, 'cf1' AS family, 'date' AS qualifier, line_seq AS version,
    strftime(load_ts, '%Y-%m-%d') AS cell_value
FROM lines
UNION ALL SELECT barcode, 'cf1', 'code', line_seq, category_1 FROM lines
UNION ALL SELECT barcode, 'cf2', 'name', line_seq, product_name FROM lines
