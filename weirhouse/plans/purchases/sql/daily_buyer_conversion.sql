-- uses: history_items, ods_dau_load
SELECT
    dw_dt,
    count(DISTINCT user_id) AS buyer_cnt,
    count(DISTINCT order_id) AS order_cnt,
    coalesce(sum(revenue), 0) AS revenue,
    dau,
    CASE WHEN dau > 0 THEN buyer_cnt / dau END AS conversion
FROM history_items
FULL JOIN (SELECT dw_dt, max(dau) AS dau FROM ods_dau_load GROUP BY dw_dt) USING (dw_dt)
GROUP BY dw_dt, dau
