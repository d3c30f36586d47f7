-- uses: interface_calls
SELECT x, unnest([visits, timeouts]) AS y, unnest(['visit', 'timeout-visit']) AS z
FROM (
    SELECT
        strftime(msg_ts, '%H:00') AS x,
        count(*) AS visits, count(*) FILTER (state = 'timeout') AS timeouts
    FROM interface_calls
    JOIN apm_topic USING (msg_offset)
    GROUP BY x
)
