WITH sessions AS (
    SELECT
        product_id,
        count(DISTINCT session_id) FILTER (event_type = 'PAGE_VIEW') AS view_sessions,
        count(DISTINCT session_id) FILTER (event_type = 'ADD_TO_CART') AS cart_sessions,
        count(DISTINCT session_id) FILTER (event_type = 'PURCHASE') AS purchase_sessions,
        count(DISTINCT session_id) FILTER (event_type IN ('ADD_TO_CART', 'PURCHASE')) - purchase_sessions
            AS abandoned_sessions,
        100 * purchase_sessions / nullif(view_sessions, 0) AS conversion_pct
    FROM user_events
    WHERE product_id IS NOT NULL
    GROUP BY product_id
),
revenue AS (SELECT product_id, sum(total_amount) AS gmv FROM transactions WHERE status = 'COMPLETED' GROUP BY ALL)
SELECT sessions.*, coalesce(gmv, 0)::DECIMAL(22, 2) AS completed_gmv
FROM sessions LEFT JOIN revenue USING (product_id)
