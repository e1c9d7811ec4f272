SELECT
    date_trunc('hour', event_time) AS hour_start,
    sum(if(event_type = 'PURCHASE', amount, 0))::DECIMAL(22, 2) AS gmv,
    count(*) FILTER (event_type = 'PURCHASE') AS order_count,
    count(*) AS event_count,
    count(DISTINCT user_id) AS distinct_users
FROM (${stream_event_archive})
GROUP BY 1
