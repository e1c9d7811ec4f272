SELECT
    if(regexp_full_match(event_timestamp[:10], ${date_form}), try_cast(event_timestamp[:10] AS DATE), NULL)
        AS event_date,
    platform,
    count(DISTINCT session_id) FILTER (event_type = 'PAGE_VIEW') AS page_views,
    count(DISTINCT session_id) FILTER (event_type = 'ADD_TO_CART') AS add_to_cart,
    count(DISTINCT session_id) FILTER (event_type = 'CHECKOUT') AS checkouts,
    count(DISTINCT session_id) FILTER (event_type = 'PURCHASE') AS purchases,
    round(10000 * add_to_cart / nullif(page_views, 0)) / 100 AS view_to_cart_pct,
    round(10000 * checkouts / nullif(add_to_cart, 0)) / 100 AS cart_to_checkout_pct,
    round(10000 * purchases / nullif(checkouts, 0)) / 100 AS checkout_to_purchase_pct,
    round(10000 * purchases / nullif(page_views, 0)) / 100 AS overall_conversion_pct
FROM user_events
GROUP BY 1, 2
ORDER BY event_date DESC, platform
