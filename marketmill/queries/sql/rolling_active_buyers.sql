WITH sales AS (FROM transactions WHERE status = 'COMPLETED' AND order_date IS NOT NULL),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS as_of FROM sales
)
SELECT
    as_of,
    count(DISTINCT buyer_id) FILTER (order_date = as_of) AS daily_buyers,
    coalesce(sum(total_amount) FILTER (order_date = as_of), 0)::DECIMAL(22, 2) AS daily_gmv,
    count(DISTINCT buyer_id) AS buyers_90d,
    coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS gmv_90d
FROM calendar LEFT JOIN sales ON order_date BETWEEN as_of - 90 AND as_of
GROUP BY as_of
