WITH first_copies AS (
    FROM (${stream_event_archive})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY if(event_id <> '', [event_id], [sequence_no::VARCHAR, shard])
        ORDER BY arrived_at, sequence_no, shard
    )
)
SELECT
    event_date AS metric_date,
    event_hour AS metric_hour,
    sum(if(event_type = 'PURCHASE', amount, 0))::DECIMAL(22, 2) AS gmv,
    count(*) FILTER (event_type = 'PURCHASE') AS order_count,
    count(*) AS event_count
FROM first_copies
GROUP BY ALL
