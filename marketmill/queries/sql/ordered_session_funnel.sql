WITH events AS (
    SELECT session_id, event_type, ${utc_of_iso_text} AS event_time
    FROM (SELECT *, event_timestamp AS iso_text FROM user_events WHERE session_id IS NOT NULL)
),
sessions AS (
    SELECT
        min(event_time) FILTER (event_type = 'PAGE_VIEW') AS viewed_at,
        list(event_time) FILTER (event_type = 'ADD_TO_CART') AS carts,
        list(event_time) FILTER (event_type = 'CHECKOUT') AS checkouts,
        list(event_time) FILTER (event_type = 'PURCHASE') AS purchases
    FROM events
    GROUP BY session_id
    HAVING viewed_at IS NOT NULL
),
step_2 AS (SELECT *, list_min(list_filter(carts, lambda t: t >= viewed_at)) AS carted_at FROM sessions),
step_3 AS (SELECT *, list_min(list_filter(checkouts, lambda t: t >= carted_at)) AS checked_out_at FROM step_2),
step_4 AS (SELECT *, list_min(list_filter(purchases, lambda t: t >= checked_out_at)) AS purchased_at FROM step_3)
SELECT
    viewed_at::DATE AS start_date,
    count(*) AS viewed,
    count(carted_at) AS carted,
    count(checked_out_at) AS checked_out,
    count(purchased_at) AS purchased,
    avg(epoch_us(purchased_at) - epoch_us(viewed_at)) / 1e6 AS avg_seconds_to_purchase
FROM step_4
GROUP BY 1
