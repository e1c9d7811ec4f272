WITH requests (dashboard_date, metric_hour, first_day, last_day) AS (
    VALUES
        (DATE '2024-06-15', '10', DATE '2024-01-01', DATE '2024-12-31'),
        (DATE '2024-06-12', '20', DATE '2024-05-13', DATE '2024-06-12'),
        (DATE '2024-06-19', '09', DATE '2024-05-20', DATE '2024-06-19')
),
realtime AS (
    SELECT
        dashboard_date,
        metric_hour AS label,
        trunc(coalesce(max(metric_value) FILTER (sk = 'GMV'), 0))::DOUBLE AS gmv,
        coalesce(max(metric_value) FILTER (sk = 'ORDER_COUNT'), 0) AS order_count,
        coalesce(max(metric_value) FILTER (sk = 'ACTIVE_USERS'), 0) AS active_users
    FROM requests LEFT JOIN (${stream_hourly_metrics}) ON pk = 'METRIC#' || dashboard_date || '#' || metric_hour
    GROUP BY ALL
),
sales AS (
    SELECT dashboard_date, category AS label, sum(order_count) AS order_count, sum(gmv) AS gmv, avg(aov) AS aov
    FROM requests JOIN (${daily_summary_refresh}) AS summary ON order_date BETWEEN first_day AND last_day
    GROUP BY dashboard_date, category
    QUALIFY row_number() OVER (PARTITION BY dashboard_date ORDER BY sum(summary.gmv) DESC, category) <= 50
),
funnel AS (
    SELECT
        dashboard_date,
        'ALL' AS label,
        count(DISTINCT user_id) FILTER (event_type = 'PAGE_VIEW') AS page_views,
        count(DISTINCT user_id) FILTER (event_type = 'ADD_TO_CART') AS add_to_cart,
        count(DISTINCT user_id) FILTER (event_type = 'CHECKOUT') AS checkouts,
        count(DISTINCT user_id) FILTER (event_type = 'PURCHASE') AS purchases,
        coalesce(round(10000 * add_to_cart / nullif(page_views, 0)) / 100, 0) AS view_to_cart_pct,
        coalesce(round(10000 * checkouts / nullif(add_to_cart, 0)) / 100, 0) AS cart_to_checkout_pct,
        coalesce(round(10000 * purchases / nullif(checkouts, 0)) / 100, 0) AS checkout_to_purchase_pct,
        coalesce(round(10000 * purchases / nullif(page_views, 0)) / 100, 0) AS overall_conversion_pct
    FROM requests LEFT JOIN user_events ON event_timestamp[:10] = dashboard_date::VARCHAR
    GROUP BY dashboard_date
),
seller_sizes AS (
    SELECT dashboard_date, sizes.* RENAME (segment_label AS label) FROM requests, (${seller_segment_summary}) AS sizes
),
user_sizes AS (
    SELECT dashboard_date, sizes.* RENAME (segment_label AS label) FROM requests, (${user_segment_summary}) AS sizes
),
figures (widget, dashboard_date, label, measure, figure) AS (
    SELECT 'realtime', * FROM (UNPIVOT realtime ON COLUMNS(* EXCLUDE (dashboard_date, label)))
    UNION ALL
    SELECT 'sales', * FROM (UNPIVOT sales ON COLUMNS(* EXCLUDE (dashboard_date, label)))
    UNION ALL
    SELECT 'funnel', * FROM (UNPIVOT funnel ON COLUMNS(* EXCLUDE (dashboard_date, label)))
    UNION ALL
    SELECT 'seller_segments', * FROM (UNPIVOT seller_sizes ON COLUMNS(* EXCLUDE (dashboard_date, label)))
    UNION ALL
    SELECT 'user_segments', * FROM (UNPIVOT user_sizes ON COLUMNS(* EXCLUDE (dashboard_date, label)))
)
SELECT dashboard_date, widget, label, measure, figure::DOUBLE AS figure FROM figures
