WITH clocked AS (
    SELECT *, least(event_date + to_hours(event_hour), arrived_at + INTERVAL 14 HOUR) AS clock
    FROM (${stream_event_archive})
),
measured AS (
    SELECT *, epoch(max(clock) OVER so_far - date_trunc('hour', clock)) / 3600 - 1 AS hours_late
    FROM clocked
    WINDOW so_far AS (ORDER BY date_trunc('minute', arrived_at))
)
SELECT
    shard,
    CASE
        WHEN hours_late < 0 THEN 'on_time'
        WHEN hours_late < 1 THEN 'under_1h'
        WHEN hours_late < 6 THEN '1h_to_6h'
        WHEN hours_late < 24 THEN '6h_to_24h'
        WHEN hours_late < 48 THEN '24h_to_48h'
        ELSE '48h_or_more'
    END AS lateness,
    sum(if(event_type = 'PURCHASE', amount, 0))::DECIMAL(22, 2) AS gmv,
    count(*) FILTER (event_type = 'PURCHASE') AS order_count,
    count(*) AS event_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY shard) AS share_pct
FROM measured
GROUP BY 1, 2
