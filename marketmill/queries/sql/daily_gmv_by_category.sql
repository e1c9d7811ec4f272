SELECT
    order_date,
    category,
    count(DISTINCT transaction_id) AS total_orders,
    count(DISTINCT buyer_id) AS unique_buyers,
    sum(total_amount)::DECIMAL(22, 2) AS gmv,
    avg(total_amount) AS avg_order_value,
    sum(if(status = 'COMPLETED', total_amount, 0))::DECIMAL(22, 2) AS completed_gmv,
    round(10000 * completed_gmv / nullif(gmv, 0)) / 100 AS completion_rate_pct
FROM transactions
WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
GROUP BY order_date, category
ORDER BY order_date, gmv DESC, category
