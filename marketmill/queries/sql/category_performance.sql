SELECT
    category,
    count(DISTINCT transaction_id) AS total_orders,
    count(DISTINCT seller_id) AS unique_sellers,
    count(DISTINCT buyer_id) AS unique_buyers,
    sum(total_amount)::DECIMAL(22, 2) AS total_gmv,
    avg(total_amount) AS avg_order_value,
    min(total_amount) AS min_order_value,
    max(total_amount) AS max_order_value,
    round(10000 * sum(if(status = 'COMPLETED', total_amount, 0)) / nullif(total_gmv, 0)) / 100 AS completion_rate_pct
FROM transactions
GROUP BY category
ORDER BY total_gmv DESC, category
