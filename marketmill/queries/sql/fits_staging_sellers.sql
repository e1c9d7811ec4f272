-- Whether a row fits the staging table of sellers.
coalesce(strlen(seller_id), 0) <= 36
AND coalesce(strlen(seller_name), 0) <= 255
AND coalesce(strlen(tier), 0) <= 20
AND coalesce(strlen(province), 0) <= 100
