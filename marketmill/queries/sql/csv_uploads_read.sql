SELECT
    object_key,
    nullif(fields[list_position(header, 'transaction_id')], '') AS transaction_id,
    nullif(fields[list_position(header, 'order_date')], '') AS order_date,
    nullif(fields[list_position(header, 'seller_id')], '') AS seller_id,
    nullif(fields[list_position(header, 'buyer_id')], '') AS buyer_id,
    nullif(fields[list_position(header, 'product_id')], '') AS product_id,
    nullif(fields[list_position(header, 'category')], '') AS category,
    nullif(fields[list_position(header, 'province')], '') AS province,
    nullif(fields[list_position(header, 'quantity')], '') AS quantity,
    nullif(fields[list_position(header, 'unit_price')], '') AS unit_price,
    nullif(fields[list_position(header, 'total_amount')], '') AS total_amount,
    nullif(fields[list_position(header, 'payment_method')], '') AS payment_method,
    nullif(fields[list_position(header, 'status')], '') AS status,
    nullif(fields[list_position(header, 'created_at')], '') AS created_at
FROM (${upload_lines})
WHERE line_no > 1 AND object_key LIKE 'transactions/%'
