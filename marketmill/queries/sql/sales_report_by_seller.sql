SELECT
    seller_id AS dimension,
    count(DISTINCT transaction_id) AS order_count,
    sum(total_amount)::DECIMAL(22, 2) AS gmv,
    avg(total_amount) AS aov
FROM transactions
WHERE status = 'COMPLETED' AND year(order_date) = 2024
GROUP BY seller_id
ORDER BY gmv DESC, dimension
LIMIT 50
