SELECT *, ['CHAMPION', 'LOYAL', 'AT_RISK', 'DORMANT'][cluster_id + 1] AS segment_label
FROM (
    SELECT
        user_id,
        recency_days,
        frequency,
        monetary,
        ntile(4) OVER (ORDER BY round(rfm_score, 9) DESC, user_id) - 1 AS cluster_id
    FROM (${buyer_rfm_zscores})
)
