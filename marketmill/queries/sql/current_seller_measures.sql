WITH latest AS (SELECT max(order_date) AS as_of FROM transactions),
rated AS (FROM (SELECT *, (FROM latest) AS as_of FROM sellers) WHERE as_of IS NOT NULL),
counted AS (SELECT *, (FROM latest) AS as_of FROM transactions)
FROM (${seller_measures})
