SELECT
    listed.platform,
    count(DISTINCT user_id) FILTER (event_type = 'PAGE_VIEW') AS page_views,
    count(DISTINCT user_id) FILTER (event_type = 'ADD_TO_CART') AS add_to_cart,
    count(DISTINCT user_id) FILTER (event_type = 'CHECKOUT') AS checkouts,
    count(DISTINCT user_id) FILTER (event_type = 'PURCHASE') AS purchases,
    coalesce(round(10000 * add_to_cart / nullif(page_views, 0)) / 100, 0) AS view_to_cart_pct,
    coalesce(round(10000 * checkouts / nullif(add_to_cart, 0)) / 100, 0) AS cart_to_checkout_pct,
    coalesce(round(10000 * purchases / nullif(checkouts, 0)) / 100, 0) AS checkout_to_purchase_pct,
    coalesce(round(10000 * purchases / nullif(page_views, 0)) / 100, 0) AS overall_conversion_pct
FROM (VALUES ('ALL'), ('WEB'), ('ANDROID'), ('IOS')) AS listed (platform)
LEFT JOIN user_events ON event_timestamp LIKE '2024-06-15%' AND listed.platform IN ('ALL', user_events.platform)
GROUP BY listed.platform
