WITH lines AS (
    SELECT DISTINCT host, file_name, byte_offset, string_split(string_split(line, '|')[3], '&') AS pieces
    FROM read_log
)
SELECT
    host, file_name, byte_offset,
    split_part(piece, '=', 1) AS param_name,
    arg_max(substr(piece, strpos(piece, '=') + 1), piece_no) AS param_value
FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no FROM lines)
WHERE contains(piece, '=')
GROUP BY host, file_name, byte_offset, param_name
