WITH sales AS (
    SELECT *, max(order_date) OVER () - order_date AS age
    FROM transactions
    WHERE status = 'COMPLETED' AND order_date IS NOT NULL
),
buyers AS (
    SELECT
        buyer_id AS user_id,
        min(age) AS recency_days,
        count(*) FILTER (age <= 90) AS frequency,
        coalesce(sum(total_amount) FILTER (age <= 90), 0)::DOUBLE AS monetary
    FROM sales
    WHERE buyer_id IS NOT NULL
    GROUP BY buyer_id
)
SELECT
    *,
    (recency_days - avg(recency_days) OVER ()) / coalesce(nullif(stddev_samp(recency_days) OVER (), 0), 1)
        AS r_scaled,
    (frequency - avg(frequency) OVER ()) / coalesce(nullif(stddev_samp(frequency) OVER (), 0), 1)
        AS f_scaled,
    (monetary - avg(monetary) OVER ()) / coalesce(nullif(stddev_samp(monetary) OVER (), 0), 1)
        AS m_scaled,
    f_scaled + m_scaled - r_scaled AS rfm_score
FROM buyers
