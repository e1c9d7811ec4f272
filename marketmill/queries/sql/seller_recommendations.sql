SELECT
    segment_filter,
    row_number() OVER (PARTITION BY segment_filter ORDER BY composite_score DESC, seller_id)::INT AS list_rank,
    * EXCLUDE (segment_filter)
FROM (SELECT *, unnest(['ALL', segment_label]) AS segment_filter FROM (${seller_scores}))
QUALIFY list_rank <= 20
