SELECT
    coalesce(scores.segment_label, 'UNKNOWN') AS seller_segment,
    coalesce(segments.segment_label, 'UNKNOWN') AS user_segment,
    count(DISTINCT transaction_id) AS order_count,
    count(DISTINCT buyer_id) AS unique_buyers,
    sum(total_amount)::DECIMAL(22, 2) AS gmv,
    100 * sum(total_amount) / nullif(sum(sum(total_amount)) OVER (), 0) AS gmv_share_pct
FROM transactions
LEFT JOIN (${seller_scores}) AS scores USING (seller_id)
LEFT JOIN (${user_segments}) AS segments ON buyer_id = user_id
WHERE status = 'COMPLETED'
GROUP BY 1, 2
