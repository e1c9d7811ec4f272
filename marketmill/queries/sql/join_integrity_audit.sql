SELECT 'unknown_seller' AS finding, seller_id AS record_id, count(*) AS row_count
FROM transactions ANTI JOIN sellers USING (seller_id)
GROUP BY ALL
UNION ALL
SELECT 'unknown_order', transaction_id, count(*)
FROM shipments ANTI JOIN transactions USING (transaction_id)
GROUP BY ALL
UNION ALL
SELECT 'completed_unshipped', transaction_id, count(*)
FROM transactions ANTI JOIN shipments USING (transaction_id)
WHERE status = 'COMPLETED'
GROUP BY ALL
UNION ALL
SELECT 'multiplied_order', transaction_id, orders * coalesce(parcels, 1) AS joined_rows
FROM (SELECT transaction_id, count(*) AS orders FROM transactions GROUP BY ALL)
LEFT JOIN (SELECT transaction_id, count(*) AS parcels FROM shipments GROUP BY ALL) USING (transaction_id)
WHERE joined_rows > 1
