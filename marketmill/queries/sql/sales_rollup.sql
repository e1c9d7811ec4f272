SELECT
    grouping(order_month, category, province)::INT AS rollup_level,
    order_month,
    category,
    province,
    count(DISTINCT transaction_id) AS order_count,
    count(DISTINCT buyer_id) AS unique_buyers,
    sum(total_amount)::DECIMAL(22, 2) AS gmv,
    sum(if(status = 'COMPLETED', total_amount, 0))::DECIMAL(22, 2) AS completed_gmv
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM transactions)
GROUP BY CUBE (order_month, category, province)
HAVING count(*) > 0
