SELECT
    transaction_id,
    order_date,
    count(DISTINCT shipment_id) AS parcels,
    count(DISTINCT shipment_id) FILTER (status = 'DELIVERED') AS delivered_parcels,
    min(pickup_date) AS first_pickup,
    max(actual_arrival) AS last_arrival,
    (last_arrival - order_date)::INT AS days_to_arrival
FROM (SELECT transaction_id, min(order_date) AS order_date FROM transactions GROUP BY ALL)
LEFT JOIN shipments USING (transaction_id)
GROUP BY transaction_id, order_date
