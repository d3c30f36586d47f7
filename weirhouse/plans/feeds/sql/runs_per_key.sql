WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id, event_type NULLS FIRST
    ) AS place
    FROM events
)
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY min(place)) AS run_no,
    event_type,
    arg_min(event_id, place) AS first_event_id,
    arg_max(event_id, place) AS last_event_id,
    count(*) AS event_count,
    coalesce(sum(value), 0) AS total
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY user_id, event_type ORDER BY place) AS island
    FROM placed
)
GROUP BY user_id, event_type, island
