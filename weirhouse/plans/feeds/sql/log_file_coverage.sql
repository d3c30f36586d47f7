WITH expected AS (
    SELECT host, strftime(moment, 'readtime_%Y%m%d%H.log') AS file_name
    FROM (
        SELECT
            host,
            unnest(range(TIMESTAMP '2016-06-01', TIMESTAMP '2016-06-05', INTERVAL 1 HOUR)) AS moment
        FROM (SELECT DISTINCT host FROM read_log)
    )
)
SELECT
    host, file_name,
    count(DISTINCT byte_offset) AS line_count,
    coalesce(arg_max(byte_offset + strlen(line) + 1, byte_offset), 0) AS resume_offset
FROM expected
LEFT JOIN read_log USING (host, file_name)
GROUP BY host, file_name
