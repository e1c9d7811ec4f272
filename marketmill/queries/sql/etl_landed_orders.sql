WITH raw_transactions AS MATERIALIZED (SELECT * EXCLUDE (object_key) FROM (${csv_uploads_read}))
FROM (${cleaned_transactions})
