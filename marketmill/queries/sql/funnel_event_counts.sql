SELECT
    event_type,
    count(DISTINCT user_id) AS users,
    count(*) AS events,
    coalesce(list_position(['PAGE_VIEW', 'ADD_TO_CART', 'CHECKOUT', 'PURCHASE'], event_type), 5) AS stage_order
FROM user_events
WHERE event_timestamp LIKE '2024-06-15%'
GROUP BY event_type
ORDER BY stage_order, event_type
