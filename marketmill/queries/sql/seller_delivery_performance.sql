WITH orders AS (
    SELECT seller_id, transaction_id, min(order_date) AS ordered
    FROM transactions
    WHERE status = 'COMPLETED'
    GROUP BY ALL
)
SELECT
    seller_id,
    count(*) AS completed_orders,
    count(*) FILTER (parcels > 0) AS shipped_orders,
    count(*) FILTER (parcels > 0 AND delivered_parcels = parcels) AS delivered_orders,
    avg(first_pickup - ordered) AS avg_days_to_pickup,
    avg(last_arrival - ordered) FILTER (delivered_parcels = parcels) AS avg_days_to_delivery
FROM orders JOIN (${order_shipment_layout}) USING (transaction_id)
GROUP BY seller_id
