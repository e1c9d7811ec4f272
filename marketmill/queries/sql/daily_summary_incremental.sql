-- The full summary of the orders and shipments with the upload merged in.
WITH new_orders AS (${cleaned_transactions}),
new_parcels AS (${cleaned_shipments}),
all_orders AS (FROM transactions ANTI JOIN new_orders USING (transaction_id) UNION ALL FROM new_orders),
all_parcels AS (FROM shipments ANTI JOIN new_parcels USING (shipment_id) UNION ALL FROM new_parcels)
FROM (WITH transactions AS (FROM all_orders), shipments AS (FROM all_parcels) FROM (${daily_summary_refresh}))
