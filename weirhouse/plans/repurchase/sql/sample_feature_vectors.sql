-- uses: sample_labels, sample_order_features
SELECT
    user_id, p_ds, y_end, label::DOUBLE AS label,
    flatten(list(
        [active, order_cnt, revenue, base_revenue, discount_amount, coupon_cnt, topic_cnt, campaign_cnt]
        ORDER BY span
    ))::DOUBLE[] AS features
FROM sample_labels
JOIN sample_order_features USING (user_id, p_ds, y_end)
GROUP BY user_id, p_ds, y_end, sample_labels.label
