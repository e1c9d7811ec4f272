WITH bought AS (
    SELECT province, sum(total_amount) AS gmv
    FROM transactions
    WHERE status = 'COMPLETED' AND year(order_date) = 2024
    GROUP BY ALL
),
shipped AS (
    SELECT dest_province AS province, sum(shipping_cost) AS shipping_cost
    FROM shipments
    WHERE year(pickup_date) = 2024
    GROUP BY ALL
),
joined AS (SELECT province, count(*) AS new_sellers FROM sellers WHERE year(join_date) = 2024 GROUP BY ALL),
browsing AS (
    SELECT province, count(DISTINCT buyer_id) AS browsing_buyers
    FROM transactions
    WHERE status = 'COMPLETED' AND year(order_date) = 2024 AND buyer_id IN (SELECT user_id FROM user_events)
    GROUP BY ALL
)
SELECT
    province,
    coalesce(sum(gmv), 0)::DECIMAL(22, 2) AS gmv,
    coalesce(sum(shipping_cost), 0)::DECIMAL(22, 2) AS shipping_cost,
    coalesce(sum(new_sellers), 0)::BIGINT AS new_sellers,
    coalesce(sum(browsing_buyers), 0)::BIGINT AS browsing_buyers
FROM (FROM bought UNION ALL BY NAME FROM shipped UNION ALL BY NAME FROM joined UNION ALL BY NAME FROM browsing)
GROUP BY province
ORDER BY 2 DESC, province NULLS FIRST
