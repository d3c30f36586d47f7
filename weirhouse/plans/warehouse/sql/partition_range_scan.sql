-- uses: ods_order_load
SELECT
    dw_dt,
    count(line_seq) AS line_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM (SELECT DATE '2015-11-01' + n::INTEGER AS dw_dt FROM range(61) days(n))
LEFT JOIN ods_order_load USING (dw_dt)
GROUP BY dw_dt
