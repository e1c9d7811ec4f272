WITH sales AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY buyer_id))::DATE AS cohort_month
    FROM transactions
    WHERE status = 'COMPLETED' AND order_date IS NOT NULL AND buyer_id IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT buyer_id) AS cohort_size FROM sales GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date)::INT AS months_since,
    cohort_size,
    count(DISTINCT buyer_id) AS active_buyers,
    100 * active_buyers / cohort_size AS retention_pct,
    sum(total_amount)::DECIMAL(22, 2) AS gmv
FROM sales JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
