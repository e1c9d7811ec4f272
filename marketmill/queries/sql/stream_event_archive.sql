SELECT
    sequence_no,
    shard,
    arrived_at,
    body ->> 'event_id' AS event_id,
    coalesce(body ->> 'user_id', 'unknown') AS user_id,
    coalesce(body ->> 'event_type', 'UNKNOWN') AS event_type,
    coalesce(event_time, arrived_at) AS event_time,
    coalesce(try_cast(iso_text[:10] AS DATE), arrived_at::DATE) AS event_date,
    hour(coalesce(try_cast(iso_text[:19] AS TIMESTAMP), arrived_at))::INT AS event_hour,
    body ->> 'platform' AS platform,
    body ->> 'session_id' AS session_id,
    body ->> 'product_id' AS product_id,
    coalesce(amount, 0) AS amount
FROM (${judged_records})
WHERE reason IS NULL
