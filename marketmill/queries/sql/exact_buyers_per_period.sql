-- What summary_buyer_sketches estimates.
SELECT
    period_kind,
    date_trunc(period_kind, order_date)::DATE AS period_start,
    category,
    sum(total_amount)::DECIMAL(22, 2) AS gmv,
    count(DISTINCT buyer_id) AS unique_buyers
FROM (SELECT *, unnest(['week', 'month']) AS period_kind FROM transactions WHERE order_date IS NOT NULL)
GROUP BY ALL
