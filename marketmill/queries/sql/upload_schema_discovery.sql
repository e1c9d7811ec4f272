WITH cells AS (
    SELECT
        dataset,
        object_key,
        column_name,
        if(line_no > 1 AND len(fields) = len(header), nullif(fields[list_position(header, column_name)], ''), NULL)
            AS value,
        value AS iso_text
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM (${upload_lines}))
)
SELECT
    dataset,
    column_name,
    CASE count(value)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(value AS BIGINT)) FILTER (regexp_full_match(value, '[+-]?\d+')) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(value, ${decimal_form})) THEN 'double'
        WHEN count(*) FILTER (lower(value) IN ('true', 'false')) THEN 'boolean'
        WHEN count(try_cast(value AS DATE)) FILTER (regexp_full_match(value, ${date_form})) THEN 'date'
        WHEN count(${utc_of_iso_text}) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(DISTINCT object_key) AS file_count,
    count(value) AS value_count
FROM cells
GROUP BY dataset, column_name
