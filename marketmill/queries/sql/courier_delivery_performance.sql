SELECT
    courier,
    origin_province,
    dest_province,
    count(DISTINCT shipment_id) AS parcels,
    count(DISTINCT shipment_id) FILTER (status = 'RETURNED') AS returned_parcels,
    sum(shipping_cost)::DECIMAL(22, 2) AS total_shipping_cost,
    avg(actual_arrival - pickup_date) AS avg_delivery_days,
    quantile_disc(actual_arrival - pickup_date, 0.9)::INT AS p90_delivery_days,
    100 * avg((actual_arrival <= estimated_arrival)::INT) AS on_time_pct
FROM shipments
GROUP BY ALL
