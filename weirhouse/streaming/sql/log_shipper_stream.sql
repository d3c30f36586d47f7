SELECT DISTINCT
    host, file_name, byte_offset,
    strftime(moment, '%Y-%m-%d %H') AS file_hour,
    'log-readtime_yearmonthdayhour.log' AS topic,
    line
FROM (SELECT *, try_strptime(file_name, 'readtime_%Y%m%d%H.log') AS moment FROM read_log)
WHERE moment >= TIMESTAMP '2016-06-01' AND strftime(moment, 'readtime_%Y%m%d%H.log') = file_name
