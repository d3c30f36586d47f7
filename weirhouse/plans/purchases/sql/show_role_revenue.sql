-- uses: purchase_items, ods_show_merge
SELECT
    dw_id AS show_dw_id, show_role, show_id, show_name,
    count(*) AS item_cnt,
    count(DISTINCT order_id) AS order_cnt,
    count(DISTINCT user_id) AS buyer_cnt,
    coalesce(sum(revenue), 0) AS revenue
FROM (
    SELECT
        unnest(['live', 'preview', 'replay']) AS show_role,
        unnest([show_id, preview_show_id, replay_show_id]) AS show_id,
        user_id, order_id, revenue
    FROM purchase_items
)
JOIN ods_show_merge USING (show_id)
GROUP BY dw_id, show_role, show_id, show_name
