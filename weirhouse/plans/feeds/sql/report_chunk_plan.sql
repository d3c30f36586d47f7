WITH reports AS (
    SELECT DISTINCT
        regexp_extract(file_path, 'installs_(.+)_\d{6}_overview', 1) AS package_name,
        try_strptime(file_path[-19:-14], '%Y%m')::DATE AS file_dt
    FROM landed_files
    WHERE regexp_full_match(file_path, 'stats/installs/installs_[^/]+_\d{6}_overview\.csv')
), chunks AS (
    SELECT
        package_name,
        DATE '2015-08-01' + 30 * n::INTEGER AS chunk_start,
        least(chunk_start + 29, DATE '2016-10-01') AS chunk_end
    FROM (
        SELECT package_name, unnest(range(15)) AS n
        FROM (SELECT DISTINCT package_name FROM reports WHERE file_dt IS NOT NULL)
    )
)
SELECT
    package_name, chunk_start, chunk_end,
    count(*) FILTER (file_dt BETWEEN chunk_start AND chunk_end) AS file_count,
    coalesce(
        max(file_dt) FILTER (file_dt BETWEEN DATE '2015-08-01' AND chunk_end), DATE '2015-07-31'
    ) AS next_start
FROM chunks
JOIN reports USING (package_name)
GROUP BY package_name, chunk_start, chunk_end
