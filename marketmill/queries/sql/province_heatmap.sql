SELECT
    province,
    count(DISTINCT transaction_id) AS total_orders,
    count(DISTINCT buyer_id) AS unique_buyers,
    sum(total_amount)::DECIMAL(22, 2) AS total_gmv,
    avg(total_amount) AS avg_order_value,
    round(10000 * total_gmv / nullif((SELECT sum(total_amount) FROM transactions), 0)) / 100 AS gmv_percentage
FROM transactions
WHERE status = 'COMPLETED'
GROUP BY province
ORDER BY total_gmv DESC, province
