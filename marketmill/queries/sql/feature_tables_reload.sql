SELECT 'seller_scores' AS tbl, count(*) FILTER (fits) AS cnt, count(*) FILTER (NOT fits) AS refused_rows
FROM (
    SELECT strlen(seller_id) <= 256 AND strlen(seller_name) <= 256 AND strlen(tier) <= 50 AS fits
    FROM (${seller_scores})
)
UNION ALL
SELECT 'user_segments', count(*) FILTER (strlen(user_id) <= 256), count(*) FILTER (strlen(user_id) > 256)
FROM (${user_segments})
