-- uses: history_items
WITH items AS (
    SELECT
        *,
        date_trunc('month', min(dw_dt) OVER (PARTITION BY user_id))::DATE AS cohort_month,
        date_diff('month', cohort_month, dw_dt) AS month_no
    FROM history_items
), months AS (
    SELECT
        cohort_month,
        unnest(range(date_diff('month', cohort_month, (SELECT max(dw_dt) FROM items)) + 1))::INTEGER AS month_no,
        count(DISTINCT user_id) AS cohort_size
    FROM items
    GROUP BY cohort_month
), counted AS (
    SELECT
        cohort_month, months.month_no, cohort_size,
        count(DISTINCT user_id) AS buyer_cnt,
        count(DISTINCT order_id) AS order_cnt,
        coalesce(sum(revenue), 0) AS revenue
    FROM months LEFT JOIN items USING (cohort_month, month_no)
    GROUP BY ALL
)
SELECT
    *,
    buyer_cnt / cohort_size AS retention,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_no) AS revenue_to_date
FROM counted
