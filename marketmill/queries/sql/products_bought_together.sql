WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS product_buyers
    FROM (SELECT DISTINCT buyer_id, product_id FROM transactions WHERE status = 'COMPLETED')
    WHERE buyer_id <> '' AND product_id <> ''
)
SELECT
    one.product_id,
    row_number() OVER (PARTITION BY one.product_id ORDER BY count(*) DESC, other.product_id)::INT AS list_rank,
    other.product_id AS related_product_id,
    count(*) AS shared_buyers,
    one.product_buyers,
    100 * count(*) / one.product_buyers AS share_pct
FROM bought AS one JOIN bought AS other ON one.buyer_id = other.buyer_id AND one.product_id <> other.product_id
GROUP BY one.product_id, one.product_buyers, other.product_id
HAVING count(*) >= 2
QUALIFY list_rank <= 10
