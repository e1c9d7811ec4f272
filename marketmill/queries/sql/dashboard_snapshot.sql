WITH realtime AS (SELECT gmv, order_count, active_users FROM (${realtime_metrics_lookup}) WHERE metric_hour = '10'),
funnel AS (SELECT page_views, add_to_cart, checkouts, purchases FROM (${user_funnel_for_day}) WHERE platform = 'ALL'),
figures (widget, label, figure) AS (
    SELECT 'realtime', * FROM (UNPIVOT realtime ON COLUMNS(*))
    UNION ALL
    SELECT 'sales', dimension, gmv FROM (${sales_report_by_category})
    UNION ALL
    SELECT 'funnel', * FROM (UNPIVOT funnel ON COLUMNS(*))
    UNION ALL
    SELECT 'seller_segments', segment_label, seller_count FROM (${seller_segment_summary})
    UNION ALL
    SELECT 'user_segments', segment_label, user_count FROM (${user_segment_summary})
)
SELECT widget, label, figure::DECIMAL(22, 2) AS figure FROM figures
