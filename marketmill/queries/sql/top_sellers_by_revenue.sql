SELECT * RENAME (province AS seller_province)
FROM (${seller_revenue_view})
ORDER BY total_revenue DESC, seller_id
LIMIT 10
