-- uses: shop_requests
SELECT
    round_no,
    count(*) AS requested,
    count(*) FILTER (status = 200) AS stored,
    count(*) FILTER (status = 404) AS dropped,
    count(*) FILTER (status IN (500, 502) AND has_more) AS retrying,
    count(*) FILTER (status IN (500, 502) AND NOT has_more) AS exhausted,
    count(*) FILTER (status NOT IN (200, 404, 500, 502)) AS failed
FROM shop_requests
GROUP BY round_no
