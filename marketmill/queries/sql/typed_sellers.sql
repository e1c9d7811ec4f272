-- Every uploaded seller row, typed, with the rules that it breaks.
SELECT *, list_filter([
    if(seller_id <> '', NULL, 'seller_id'),
    if(seller_name <> '', NULL, 'seller_name'),
    if(tier IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM'), NULL, 'tier'),
    if(rating BETWEEN 1 AND 5, NULL, 'rating')
], lambda name: name IS NOT NULL) AS failed_columns
FROM (
    SELECT
        trim(nullif(seller_id, ''), ' ') AS seller_id,
        trim(nullif(seller_name, ''), ' ') AS seller_name,
        upper(trim(nullif(tier, ''), ' ')) AS tier,
        upper(trim(nullif(province, ''), ' ')) AS province,
        if(regexp_full_match(join_date, ${date_form}), try_cast(join_date AS DATE), NULL) AS join_date,
        if(regexp_full_match(trim(total_products, ' '), '[+-]?\d+'), try_cast(total_products AS INT), NULL)
            AS total_products,
        if(regexp_full_match(trim(rating, ' '), ${decimal_form}), try_cast(rating AS DECIMAL(3, 2)), NULL) AS rating,
        coalesce(lower(trim(is_official, ' ')) IN ('true', '1', 'yes'), false) AS is_official,
        raw_sellers.seller_id AS raw_key
    FROM raw_sellers
)
