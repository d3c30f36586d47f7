-- uses: ods_order_load
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY min(line_seq)) AS run_no,
    pay_dt,
    min(line_seq) AS first_seq, max(line_seq) AS last_seq, count(*) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY user_id ORDER BY line_seq)
            - row_number() OVER (PARTITION BY user_id, pay_dt ORDER BY line_seq) AS island
    FROM ods_order_load
)
GROUP BY user_id, pay_dt, island
