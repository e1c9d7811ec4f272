WITH before_this_month AS (
    FROM transactions
    WHERE order_date < (SELECT date_trunc('month', max(order_date)) FROM transactions WHERE status = 'COMPLETED')
),
earlier AS (
    WITH transactions AS (FROM before_this_month)
    FROM (${user_segments})
    QUALIFY count(*) OVER () >= 4
),
moves AS (
    SELECT coalesce(earlier.segment_label, 'NEW') AS from_label, today.segment_label AS to_label
    FROM (${user_segments}) AS today LEFT JOIN earlier USING (user_id)
)
SELECT *, 100 * user_count / sum(user_count) OVER (PARTITION BY from_label) AS share_pct
FROM (SELECT from_label, to_label, count(*) AS user_count FROM moves GROUP BY ALL)
