SELECT
    coalesce(segment_label, 'NONE') AS segment_label,
    count(DISTINCT user_id) AS users,
    count(DISTINCT session_id) FILTER (event_type = 'PAGE_VIEW') AS page_views,
    count(DISTINCT session_id) FILTER (event_type = 'ADD_TO_CART') AS add_to_cart,
    count(DISTINCT session_id) FILTER (event_type = 'CHECKOUT') AS checkouts,
    count(DISTINCT session_id) FILTER (event_type = 'PURCHASE') AS purchases,
    round(10000 * purchases / nullif(page_views, 0)) / 100 AS overall_conversion_pct
FROM user_events LEFT JOIN (${user_segments}) USING (user_id)
GROUP BY 1
