-- uses: counted_readings
SELECT
    dt, user_id,
    concat_ws('.', 'qd-readtime', dt, user_id) AS store_key,
    sum(read_time)::BIGINT AS read_time
FROM counted_readings
GROUP BY dt, user_id
