WITH measured AS (${current_seller_measures})
SELECT * EXCLUDE (as_of) FROM (${scored_sellers})
