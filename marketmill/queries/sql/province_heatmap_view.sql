SELECT province, total_orders AS order_count, unique_buyers, total_gmv AS gmv, avg_order_value AS aov
FROM (${province_heatmap})
