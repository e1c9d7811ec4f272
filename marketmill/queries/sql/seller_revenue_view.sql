SELECT
    seller_id,
    seller_name,
    tier,
    sellers.province,
    count(DISTINCT transaction_id) AS total_transactions,
    sum(total_amount)::DECIMAL(22, 2) AS total_revenue,
    avg(total_amount) AS avg_transaction_value,
    count(DISTINCT buyer_id) AS unique_customers,
    rating AS seller_rating
FROM transactions JOIN sellers USING (seller_id)
WHERE status = 'COMPLETED'
GROUP BY ALL
