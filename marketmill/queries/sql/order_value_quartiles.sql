SELECT
    row_number() OVER by_value AS value_rank,
    transaction_id,
    total_amount,
    (ntile(4) OVER by_value - 1)::INT AS quartile
FROM transactions
WINDOW by_value AS (ORDER BY total_amount DESC, transaction_id)
