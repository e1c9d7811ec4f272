SELECT
    category AS dimension,
    sum(order_count)::BIGINT AS order_count,
    sum(gmv)::DECIMAL(22, 2) AS gmv,
    avg(aov) AS aov
FROM (${daily_summary_refresh})
WHERE year(order_date) = 2024
GROUP BY category
ORDER BY 3 DESC, dimension
LIMIT 50
