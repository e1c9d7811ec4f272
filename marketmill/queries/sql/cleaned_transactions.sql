-- The valid uploaded transactions, one row per transaction_id.
SELECT * EXCLUDE (raw_key, failed_columns)
FROM (${typed_transactions})
WHERE len(failed_columns) = 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY
        created_at DESC, order_date, seller_id, buyer_id, product_id, category, province, quantity,
        unit_price, total_amount, payment_method, status
)
