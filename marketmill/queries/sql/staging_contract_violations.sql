-- Each table gets a row of nulls, so that the length rules of an empty table are listed too.
WITH cells AS (
    SELECT 'transactions' AS table_name, column_name, strlen(value) AS bytes
    FROM (FROM transactions UNION ALL BY NAME SELECT NULL AS transaction_id) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (
            transaction_id, seller_id, buyer_id, product_id, category, province, payment_method, status
        )
    )
    UNION ALL
    SELECT 'shipments' AS table_name, column_name, strlen(value) AS bytes
    FROM (FROM shipments UNION ALL BY NAME SELECT NULL AS shipment_id) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (
            shipment_id, transaction_id, courier, origin_province, dest_province, status
        )
    )
    UNION ALL
    SELECT 'sellers' AS table_name, column_name, strlen(value) AS bytes
    FROM (FROM sellers UNION ALL BY NAME SELECT NULL AS seller_id) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (
            seller_id, seller_name, tier, province
        )
    )
),
limited AS (
    SELECT *, CASE
        WHEN ends_with(column_name, '_id') THEN 36
        WHEN column_name IN ('status', 'tier') THEN 20
        WHEN column_name IN ('payment_method', 'courier') THEN 50
        WHEN column_name = 'seller_name' THEN 255
        ELSE 100
    END AS max_bytes
    FROM cells
)
SELECT
    table_name,
    column_name,
    'max_length' AS rule,
    max_bytes,
    max(bytes)::INT AS longest_bytes,
    count(*) FILTER (bytes > max_bytes) AS violations
FROM limited
GROUP BY ALL
UNION ALL
SELECT 'transactions', 'transaction_id', 'not_null', NULL, NULL, count(*) - count(transaction_id) FROM transactions
UNION ALL
SELECT 'transactions', 'order_date', 'not_null', NULL, NULL, count(*) - count(order_date) FROM transactions
UNION ALL
SELECT 'shipments', 'shipment_id', 'not_null', NULL, NULL, count(*) - count(shipment_id) FROM shipments
UNION ALL
SELECT 'sellers', 'seller_id', 'not_null', NULL, NULL, count(*) - count(seller_id) FROM sellers
