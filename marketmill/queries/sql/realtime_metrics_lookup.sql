SELECT
    DATE '2024-06-15' AS metric_date,
    metric_hour,
    trunc(coalesce(max(metric_value) FILTER (sk = 'GMV'), 0))::BIGINT AS gmv,
    coalesce(max(metric_value) FILTER (sk = 'ORDER_COUNT'), 0)::BIGINT AS order_count,
    coalesce(max(metric_value) FILTER (sk = 'ACTIVE_USERS'), 0)::BIGINT AS active_users
FROM (SELECT printf('%02d', range) AS metric_hour FROM range(24))
LEFT JOIN (${stream_hourly_metrics}) ON pk = 'METRIC#2024-06-15#' || metric_hour
GROUP BY metric_hour
ORDER BY metric_hour
