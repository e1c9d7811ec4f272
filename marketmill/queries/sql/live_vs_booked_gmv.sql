WITH live AS (
    SELECT
        event_date AS metric_date,
        sum(if(event_type = 'PURCHASE', amount, 0))::DECIMAL(22, 2) AS live_gmv,
        count(*) FILTER (event_type = 'PURCHASE') AS live_orders
    FROM (${stream_event_archive})
    GROUP BY ALL
)
SELECT
    live.*,
    coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS booked_gmv,
    count(DISTINCT transaction_id) AS booked_orders,
    (live_gmv - booked_gmv)::DECIMAL(22, 2) AS gmv_gap,
    100 * gmv_gap / nullif(booked_gmv, 0) AS gap_pct
FROM live LEFT JOIN transactions ON order_date = metric_date AND status = 'COMPLETED'
GROUP BY metric_date, live_gmv, live_orders
