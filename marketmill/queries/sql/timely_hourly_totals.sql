-- The bounds of stream_metrics_bounded_lateness: each hour's totals, and how many of its events are overdue.
SELECT
    event_date AS metric_date,
    event_hour AS metric_hour,
    sum(if(event_type = 'PURCHASE', amount, 0))::DECIMAL(22, 2) AS gmv,
    count(*) FILTER (event_type = 'PURCHASE') AS order_count,
    count(*) AS active_users,
    count(*) FILTER (overdue) AS overdue_events
FROM (
    SELECT
        body ->> 'event_type' AS event_type,
        coalesce(amount, 0) AS amount,
        coalesce(try_cast(iso_text[:19] AS TIMESTAMP), arrived_at) AS clock,
        clock::DATE AS event_date,
        hour(clock)::INT AS event_hour,
        clock <= max(clock) OVER (ORDER BY arrived_at) - INTERVAL 48 HOUR AS overdue
    FROM (${judged_records})
    WHERE reason IS NULL
)
GROUP BY ALL
