-- The valid uploaded shipments, one row per shipment_id.
SELECT * EXCLUDE (raw_key, failed_columns)
FROM (${typed_shipments})
WHERE len(failed_columns) = 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY shipment_id
    ORDER BY
        pickup_date DESC, transaction_id, courier, origin_province, dest_province, weight_kg, shipping_cost,
        estimated_arrival, actual_arrival, status
)
