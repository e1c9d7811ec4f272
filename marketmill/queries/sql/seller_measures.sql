-- The measures of each seller in a relation named rated (as_of and the seller's profile) from the rows in a
-- relation named counted (as_of and an order).
SELECT
    *,
    if(all_orders = 0, 0, completed_orders / all_orders) AS completion_rate,
    if(
        current_sales > 0 AND gmv_prev_month > 0,
        greatest(-1, least(5, (gmv_current_month - gmv_prev_month) / gmv_prev_month)),
        0
    ) AS growth_rate
FROM (
    SELECT
        as_of,
        seller_id,
        seller_name,
        tier,
        rating,
        count(transaction_id) AS all_orders,
        count(sale) AS completed_orders,
        count(sale) FILTER (months_ago = 0) AS current_sales,
        coalesce(sum(sale) FILTER (order_date >= as_of - 90), 0)::DECIMAL(22, 2) AS gmv_90d,
        coalesce(sum(sale) FILTER (months_ago = 0), 0)::DECIMAL(22, 2) AS gmv_current_month,
        coalesce(sum(sale) FILTER (months_ago = 1), 0)::DECIMAL(22, 2) AS gmv_prev_month
    FROM rated LEFT JOIN (
        SELECT
            *,
            if(status = 'COMPLETED', total_amount, NULL) AS sale,
            date_diff('month', order_date, as_of) AS months_ago
        FROM counted
    ) USING (as_of, seller_id)
    GROUP BY ALL
)
