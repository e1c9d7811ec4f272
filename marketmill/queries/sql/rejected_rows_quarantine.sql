SELECT 'transactions' AS dataset, raw_key, failed_columns FROM (${typed_transactions}) WHERE len(failed_columns) > 0
UNION ALL
SELECT 'shipments' AS dataset, raw_key, failed_columns FROM (${typed_shipments}) WHERE len(failed_columns) > 0
UNION ALL
SELECT 'sellers' AS dataset, raw_key, failed_columns FROM (${typed_sellers}) WHERE len(failed_columns) > 0
