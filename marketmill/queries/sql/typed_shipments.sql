-- Every uploaded shipment row, typed, with the rules that it breaks.
SELECT *, list_filter([
    if(shipment_id <> '', NULL, 'shipment_id'),
    if(transaction_id <> '', NULL, 'transaction_id'),
    if(shipping_cost > 0, NULL, 'shipping_cost'),
    if(status IN ('PICKED_UP', 'IN_TRANSIT', 'DELIVERED', 'RETURNED'), NULL, 'status')
], lambda name: name IS NOT NULL) AS failed_columns
FROM (
    SELECT
        trim(nullif(shipment_id, ''), ' ') AS shipment_id,
        trim(nullif(transaction_id, ''), ' ') AS transaction_id,
        upper(trim(nullif(courier, ''), ' ')) AS courier,
        upper(trim(nullif(origin_province, ''), ' ')) AS origin_province,
        upper(trim(nullif(dest_province, ''), ' ')) AS dest_province,
        if(regexp_full_match(trim(weight_kg, ' '), ${decimal_form}), try_cast(weight_kg AS DECIMAL(6, 2)), NULL)
            AS weight_kg,
        if(
            regexp_full_match(trim(shipping_cost, ' '), ${decimal_form}),
            try_cast(shipping_cost AS DECIMAL(10, 2)), NULL
        ) AS shipping_cost,
        if(regexp_full_match(pickup_date, ${date_form}), try_cast(pickup_date AS DATE), NULL) AS pickup_date,
        if(regexp_full_match(estimated_arrival, ${date_form}), try_cast(estimated_arrival AS DATE), NULL)
            AS estimated_arrival,
        if(regexp_full_match(actual_arrival, ${date_form}), try_cast(actual_arrival AS DATE), NULL) AS actual_arrival,
        upper(trim(nullif(status, ''), ' ')) AS status,
        raw_shipments.shipment_id AS raw_key
    FROM raw_shipments
)
