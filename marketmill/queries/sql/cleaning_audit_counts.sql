WITH counts (dataset, raw_rows, valid_rows, written_rows) AS (
    SELECT 'transactions', count(*), count(*) FILTER (valid), count(DISTINCT transaction_id) FILTER (valid)
    FROM (SELECT *, len(failed_columns) = 0 AS valid FROM (${typed_transactions}))
    UNION ALL
    SELECT 'shipments', count(*), count(*) FILTER (valid), count(DISTINCT shipment_id) FILTER (valid)
    FROM (SELECT *, len(failed_columns) = 0 AS valid FROM (${typed_shipments}))
    UNION ALL
    SELECT 'sellers', count(*), count(*) FILTER (valid), count(DISTINCT seller_id) FILTER (valid)
    FROM (SELECT *, len(failed_columns) = 0 AS valid FROM (${typed_sellers}))
)
SELECT
    dataset,
    raw_rows,
    valid_rows,
    raw_rows - valid_rows AS dropped_rows,
    valid_rows - written_rows AS duplicates_removed,
    written_rows
FROM counts
