-- Revenue comes from the summary as it would be without any parcel.
WITH with_parcels AS (${daily_summary_refresh}),
no_parcels AS (FROM shipments WHERE false),
orders_only AS (WITH shipments AS (FROM no_parcels) FROM (${daily_summary_refresh}))
SELECT p.* REPLACE (
    o.gmv AS gmv, o.completed_gmv AS completed_gmv, o.aov AS aov, o.completion_rate_pct AS completion_rate_pct
)
FROM with_parcels AS p JOIN orders_only AS o
    ON p.order_date IS NOT DISTINCT FROM o.order_date
    AND p.category IS NOT DISTINCT FROM o.category
    AND p.buyer_province IS NOT DISTINCT FROM o.buyer_province
    AND p.payment_method IS NOT DISTINCT FROM o.payment_method
