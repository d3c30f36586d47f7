-- uses: ods_order_load
SELECT
    dw_dt,
    count(*) FILTER (load_dt <= DATE '2016-06-30') AS first_run_lines,
    count(*) FILTER (load_dt > DATE '2016-06-30') AS second_run_lines,
    count(*) AS line_count,
    coalesce(sum(o.quantity), 0)::BIGINT AS quantity
FROM ods_order_load o
JOIN stg_order USING (line_seq)
GROUP BY dw_dt
