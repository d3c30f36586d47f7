-- uses: read_log_parameters
SELECT
    (epoch_ms(try_cast(millis AS BIGINT)) + INTERVAL 8 HOUR)::DATE AS dt,
    try_cast(millis AS BIGINT) AS read_at,
    user_id, book_id,
    try_cast(log_time AS INTEGER) AS read_time
FROM (
    SELECT
        max(param_value) FILTER (param_name = 'readingTime') AS millis,
        max(param_value) FILTER (param_name = 'userId') AS user_id,
        max(param_value) FILTER (param_name = 'bookId') AS book_id,
        max(param_value) FILTER (param_name = 'logTime') AS log_time
    FROM read_log_parameters
    GROUP BY host, file_name, byte_offset
)
WHERE regexp_full_match(millis, '\d{1,13}') AND user_id != ''
    AND regexp_full_match(log_time, '-?\d{1,9}')
