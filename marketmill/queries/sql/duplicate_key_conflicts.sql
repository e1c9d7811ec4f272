WITH valid (dataset, record_key, record) AS (
    SELECT 'transactions', transaction_id, to_json(typed)
    FROM (SELECT * EXCLUDE (raw_key) FROM (${typed_transactions}) WHERE len(failed_columns) = 0) AS typed
    UNION ALL
    SELECT 'shipments', shipment_id, to_json(typed)
    FROM (SELECT * EXCLUDE (raw_key) FROM (${typed_shipments}) WHERE len(failed_columns) = 0) AS typed
    UNION ALL
    SELECT 'sellers', seller_id, to_json(typed)
    FROM (SELECT * EXCLUDE (raw_key) FROM (${typed_sellers}) WHERE len(failed_columns) = 0) AS typed
),
repeated AS (
    SELECT dataset, record_key, count(*) AS copies, list(DISTINCT record) AS records
    FROM valid
    GROUP BY ALL
    HAVING copies > 1
)
SELECT
    dataset,
    record_key,
    copies,
    len(records) AS versions,
    list_filter(
        json_keys(records[1]),
        lambda name: list_unique(list_transform(records, lambda record: [json_extract_string(record, name)])) > 1
    ) AS differing_columns
FROM repeated
