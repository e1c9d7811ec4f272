-- The columns of buyer_repurchase_model that do not depend on the model.
SELECT buyer_id AS user_id, min(age) FILTER (age >= 0) AS recency_days, bool_or(age < 0) AS repurchased
FROM (
    SELECT buyer_id, max(order_date) OVER () - 30 - order_date AS age
    FROM transactions
    WHERE status = 'COMPLETED' AND order_date IS NOT NULL
)
WHERE buyer_id IS NOT NULL
GROUP BY buyer_id
HAVING recency_days IS NOT NULL
