-- The ISO time in a column named iso_text, converted to UTC; null if it is none.
CASE WHEN regexp_full_match(
    iso_text, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?'
) THEN
    try_cast(regexp_extract(iso_text, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP)
    - to_minutes(CASE
        WHEN length(iso_text) > 19 AND iso_text[-6] IN ('+', '-')
        THEN try_cast(iso_text[-6:-4] AS INT) * 60 + try_cast(iso_text[-6] || iso_text[-2:] AS INT)
        ELSE 0
    END)
END
