WITH actual AS (
    SELECT category, sum(order_count)::BIGINT AS order_count, sum(gmv)::DECIMAL(22, 2) AS gmv
    FROM (${daily_summary_without_fanout})
    WHERE year(order_date) = 2024
    GROUP BY category
),
reported AS (
    SELECT category, sum(gmv)::DECIMAL(22, 2) AS reported_gmv, avg(aov) AS reported_aov
    FROM (${daily_summary_refresh})
    WHERE year(order_date) = 2024
    GROUP BY category
)
SELECT
    actual.category AS dimension,
    order_count,
    gmv,
    gmv / order_count AS aov_weighted,
    reported_gmv,
    reported_aov,
    (reported_gmv - gmv)::DECIMAL(22, 2) AS gmv_overstated
FROM actual JOIN reported ON actual.category IS NOT DISTINCT FROM reported.category
