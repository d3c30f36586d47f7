-- uses: interface_calls
SELECT
    dt, app_id, interface_id,
    count(*) AS call_count,
    count(*) FILTER (state = 'ok') AS ok_count,
    count(*) FILTER (state = 'error') AS error_count,
    count(*) FILTER (state = 'timeout') AS timeout_count,
    coalesce(sum(time_duration), 0) AS total_ms,
    ok_count / call_count AS success_rate
FROM interface_calls
GROUP BY dt, app_id, interface_id
