WITH expected (dataset, names) AS (
    SELECT 'transactions', list(column_name) FROM (DESCRIBE transactions)
    UNION ALL
    SELECT 'shipments', list(column_name) FROM (DESCRIBE shipments)
    UNION ALL
    SELECT 'sellers', list(column_name) FROM (DESCRIBE sellers)
    UNION ALL
    SELECT 'user_events', list(column_name) FROM (DESCRIBE user_events)
),
shapes AS (
    SELECT
        object_key,
        dataset,
        header,
        count(*) - 1 AS records,
        count(*) FILTER (len(fields) <> len(header)) AS ragged
    FROM (${upload_lines})
    GROUP BY ALL
),
landed AS (
    SELECT
        object_key,
        coalesce(records, 0) AS record_count,
        coalesce(ragged, 0) AS ragged_records,
        CASE
            WHEN header IS NULL THEN 'none'
            WHEN header = names THEN 'expected'
            WHEN list_sort(header) = list_sort(names) THEN 'reordered'
            ELSE 'different'
        END AS header_state
    FROM upload_files LEFT JOIN shapes USING (object_key) LEFT JOIN expected USING (dataset)
),
requested AS (
    SELECT object_key, count(*) AS requests
    FROM ingest_requests JOIN (${validate_ingest_requests}) USING (request_id)
    WHERE valid
    GROUP BY ALL
)
SELECT
    object_key,
    landed.object_key IS NOT NULL AS file_found,
    coalesce(requests, 0) AS valid_requests,
    record_count,
    ragged_records,
    header_state
FROM landed FULL JOIN requested USING (object_key)
