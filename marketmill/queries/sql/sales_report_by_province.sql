WITH summary AS (${daily_summary_refresh})
SELECT
    buyer_province AS dimension,
    sum(order_count)::BIGINT AS order_count,
    sum(gmv)::DECIMAL(22, 2) AS gmv,
    avg(aov) AS aov
FROM summary
WHERE order_date >= (SELECT max(order_date) - 30 FROM summary)
GROUP BY buyer_province
ORDER BY 3 DESC, dimension
LIMIT 50
