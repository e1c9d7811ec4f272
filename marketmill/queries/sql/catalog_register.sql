SELECT 'transactions' AS table_name, order_date AS partition_date, count(*) AS row_count
FROM (${cleaned_transactions})
GROUP BY ALL
UNION ALL
SELECT 'shipments' AS table_name, pickup_date AS partition_date, count(*) AS row_count
FROM (${cleaned_shipments})
GROUP BY ALL
UNION ALL
SELECT 'sellers' AS table_name, join_date AS partition_date, count(*) AS row_count
FROM (${cleaned_sellers})
GROUP BY ALL
