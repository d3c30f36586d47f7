-- uses: shop_requests
SELECT
    shop_id,
    'shop:' || shop_id || ':json' AS store_key,
    coalesce(body, '') AS store_value,
    round_no AS requests
FROM shop_requests
WHERE status = 200
