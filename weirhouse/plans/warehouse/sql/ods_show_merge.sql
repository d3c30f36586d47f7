WITH deltas AS (
    SELECT
        load_ts, show_id,
        if(show_name IN ('', 'NULL', 'null'), NULL, show_name) AS show_name,
        if(begin_ts IN ('', 'NULL', 'null'), NULL, begin_ts) AS begin_ts,
        if(end_ts IN ('', 'NULL', 'null'), NULL, end_ts) AS end_ts
    FROM stg_show
    WHERE show_id NOT IN ('', 'NULL', 'null')
    QUALIFY line_seq = max(line_seq) OVER (PARTITION BY load_ts, show_id)
), merged AS (
    SELECT
        row_number() OVER (ORDER BY min(load_ts), show_id) AS dw_id,
        show_id,
        arg_min(begin_ts, load_ts) AS first_ts,
        arg_max(show_name, load_ts) AS show_name,
        arg_max(begin_ts, load_ts) AS begin_ts,
        arg_max(end_ts, load_ts) AS end_ts
    FROM deltas
    GROUP BY show_id
)
SELECT
    dw_id,
    show_id AS dw_src_id,
    CASE WHEN regexp_full_match(first_ts[:10], '(19|20)\d\d-\d\d-\d\d')
        THEN try_cast(first_ts[:10] AS DATE) END AS dw_first_dt,
    first_ts AS dw_first_ts,
    dw_first_dt AS dw_latest_dt,
    first_ts AS dw_latest_ts,
    show_id, show_name, begin_ts, end_ts
FROM merged
