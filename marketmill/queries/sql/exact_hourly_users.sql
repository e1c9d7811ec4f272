-- What stream_active_users_approx estimates.
SELECT
    event_date AS metric_date,
    event_hour AS metric_hour,
    count(*) AS event_count,
    count(DISTINCT user_id) AS active_users
FROM (${stream_event_archive})
GROUP BY ALL
