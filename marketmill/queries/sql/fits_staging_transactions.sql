-- Whether a row fits the staging table of transactions.
order_date IS NOT NULL
AND coalesce(strlen(transaction_id), 0) <= 36
AND coalesce(strlen(seller_id), 0) <= 36
AND coalesce(strlen(buyer_id), 0) <= 36
AND coalesce(strlen(product_id), 0) <= 36
AND coalesce(strlen(category), 0) <= 100
AND coalesce(strlen(province), 0) <= 100
AND coalesce(strlen(payment_method), 0) <= 50
AND coalesce(strlen(status), 0) <= 20
