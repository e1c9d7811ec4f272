-- The fields of every non-empty line of every landed file. Line 1 is the header.
WITH files AS (
    SELECT
        object_key,
        split_part(object_key, '/', 1) AS dataset,
        list_filter(
            regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'), lambda line: line <> ''
        ) AS lines
    FROM upload_files
),
split AS (
    SELECT object_key, dataset, line_no, list_transform(
        regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
        lambda field: if(
            field LIKE '"%',
            replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(field, '^"(?:[^"]|"")*"?', ''),
            field
        )
    ) AS fields
    FROM (SELECT object_key, dataset, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
)
SELECT *, first_value(fields) OVER (PARTITION BY object_key ORDER BY line_no) AS header FROM split
