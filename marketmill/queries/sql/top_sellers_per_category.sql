WITH revenues AS (
    SELECT
        category,
        seller_id,
        sum(total_amount)::DECIMAL(22, 2) AS revenue,
        100 * sum(total_amount) / nullif(sum(sum(total_amount)) OVER (PARTITION BY category), 0) AS share_pct
    FROM transactions
    WHERE status = 'COMPLETED'
    GROUP BY category, seller_id
)
SELECT
    category,
    row_number() OVER (PARTITION BY category ORDER BY revenue DESC, seller_id)::INT AS seller_rank,
    seller_id,
    seller_name,
    tier,
    revenue,
    share_pct
FROM revenues JOIN sellers USING (seller_id)
QUALIFY seller_rank <= 10
