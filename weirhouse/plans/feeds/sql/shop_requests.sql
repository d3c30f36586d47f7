WITH RECURSIVE replies AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY shop_id ORDER BY attempt)::INTEGER AS round_no,
        attempt < max(attempt) OVER (PARTITION BY shop_id) AS has_more
    FROM shop_responses
), asked AS (
    SELECT * FROM replies WHERE round_no = 1
    UNION ALL
    SELECT replies.*
    FROM asked
    JOIN replies ON replies.shop_id = asked.shop_id AND replies.round_no = asked.round_no + 1
    WHERE asked.status IN (500, 502)
)
SELECT * FROM asked
