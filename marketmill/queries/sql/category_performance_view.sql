SELECT
    category,
    total_orders AS order_count,
    unique_buyers,
    total_gmv AS gmv,
    avg_order_value AS aov,
    unique_sellers AS seller_count,
    completion_rate_pct
FROM (${category_performance})
