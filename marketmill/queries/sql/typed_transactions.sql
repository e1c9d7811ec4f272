-- Every uploaded order row, typed, with the rules that it breaks.
SELECT *, list_filter([
    if(transaction_id <> '', NULL, 'transaction_id'),
    if(total_amount > 0, NULL, 'total_amount'),
    if(status IN ('COMPLETED', 'CANCELLED', 'PENDING', 'REFUNDED'), NULL, 'status')
], lambda name: name IS NOT NULL) AS failed_columns
FROM (
    SELECT
        trim(nullif(transaction_id, ''), ' ') AS transaction_id,
        if(regexp_full_match(order_date, ${date_form}), try_cast(order_date AS DATE), NULL) AS order_date,
        trim(nullif(seller_id, ''), ' ') AS seller_id,
        trim(nullif(buyer_id, ''), ' ') AS buyer_id,
        trim(nullif(product_id, ''), ' ') AS product_id,
        upper(trim(nullif(category, ''), ' ')) AS category,
        upper(trim(nullif(province, ''), ' ')) AS province,
        if(regexp_full_match(trim(quantity, ' '), '[+-]?\d+'), try_cast(quantity AS INT), NULL) AS quantity,
        if(regexp_full_match(trim(unit_price, ' '), ${decimal_form}), try_cast(unit_price AS DECIMAL(12, 2)), NULL)
            AS unit_price,
        if(regexp_full_match(trim(total_amount, ' '), ${decimal_form}), try_cast(total_amount AS DECIMAL(12, 2)), NULL)
            AS total_amount,
        upper(trim(nullif(payment_method, ''), ' ')) AS payment_method,
        upper(trim(nullif(status, ''), ' ')) AS status,
        ${utc_of_iso_text} AS created_at,
        raw_key
    FROM (SELECT *, transaction_id AS raw_key, trim(created_at, ' ') AS iso_text FROM raw_transactions)
)
