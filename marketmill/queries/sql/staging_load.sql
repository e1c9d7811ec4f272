WITH counts (table_name, offered_rows, loaded_rows) AS (
    SELECT 'transactions', count(*), count(*) FILTER (${fits_staging_transactions}) FROM (${cleaned_transactions})
    UNION ALL
    SELECT 'shipments', count(*), count(*) FILTER (${fits_staging_shipments}) FROM (${cleaned_shipments})
    UNION ALL
    SELECT 'sellers', count(*), count(*) FILTER (${fits_staging_sellers}) FROM (${cleaned_sellers})
)
SELECT table_name, 'FINISHED' AS status, offered_rows, loaded_rows, offered_rows - loaded_rows AS refused_rows
FROM counts
