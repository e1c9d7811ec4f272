SELECT request_id, len(errors) = 0 AS valid, if(len(errors) = 0, 200, 400) AS status_code, errors
FROM (
    SELECT request_id, list_filter([
        if(coalesce(bucket_name, '') = '', 'missing_bucket', NULL),
        if(coalesce(object_key, '') = '', 'missing_key', NULL),
        if(coalesce(iso_text, '') = '', 'missing_timestamp', NULL),
        if(bucket_name <> '' AND bucket_name NOT LIKE 'shop-%', 'invalid_bucket', NULL),
        if(
            object_key <> '' AND NOT regexp_matches(object_key, '^(transactions|shipments|sellers)/'),
            'invalid_key', NULL
        ),
        if(iso_text <> '' AND ${utc_of_iso_text} IS NULL, 'invalid_timestamp', NULL)
    ], lambda name: name IS NOT NULL) AS errors
    FROM (SELECT *, request_time AS iso_text FROM ingest_requests)
)
