SELECT *
FROM (
    SELECT
        trim(nullif(event_id, ''), ' ') AS event_id,
        trim(nullif(user_id, ''), ' ') AS user_id,
        upper(trim(nullif(event_type, ''), ' ')) AS event_type,
        ${utc_of_iso_text} AS event_time,
        try_cast(iso_text[:10] AS DATE) AS event_date,
        upper(trim(nullif(platform, ''), ' ')) AS platform,
        trim(nullif(session_id, ''), ' ') AS session_id,
        trim(nullif(product_id, ''), ' ') AS product_id,
        amount
    FROM (SELECT *, trim(event_timestamp, ' ') AS iso_text FROM user_events)
)
WHERE event_id <> '' AND event_time IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_time DESC, user_id, event_type, event_date, platform, session_id, product_id, amount
)
