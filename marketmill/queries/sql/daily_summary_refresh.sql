SELECT
    order_date,
    category,
    province AS buyer_province,
    payment_method,
    count(DISTINCT transaction_id) AS order_count,
    count(DISTINCT buyer_id) AS unique_buyers,
    sum(total_amount)::DECIMAL(22, 2) AS gmv,
    sum(if(transactions.status = 'COMPLETED', total_amount, 0))::DECIMAL(22, 2) AS completed_gmv,
    avg(total_amount) AS aov,
    round(10000 * completed_gmv / nullif(gmv, 0)) / 100 AS completion_rate_pct,
    avg(actual_arrival - pickup_date) AS avg_delivery_days,
    sum(shipping_cost)::DECIMAL(22, 2) AS total_shipping_cost,
    max(created_at) AS last_updated
FROM transactions LEFT JOIN shipments USING (transaction_id)
WHERE transactions.status IN ('COMPLETED', 'CANCELLED', 'PENDING', 'REFUNDED')
GROUP BY order_date, category, province, payment_method
