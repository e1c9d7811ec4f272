-- The valid uploaded sellers, one row per seller_id.
SELECT * EXCLUDE (raw_key, failed_columns)
FROM (${typed_sellers})
WHERE len(failed_columns) = 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY seller_id
    ORDER BY
        join_date DESC, seller_name, tier, province, total_products, rating, is_official
)
