WITH months AS (
    SELECT max(order_date) AS as_of
    FROM transactions
    WHERE order_date IS NOT NULL
    GROUP BY date_trunc('month', order_date)
),
rated AS (FROM months JOIN sellers ON join_date IS NULL OR join_date <= as_of),
counted AS (FROM months JOIN transactions ON order_date <= as_of),
measured AS (${seller_measures})
SELECT
    as_of,
    seller_id,
    composite_score,
    segment_label,
    lag(segment_label) OVER (PARTITION BY seller_id ORDER BY as_of) AS previous_label
FROM (${scored_sellers})
