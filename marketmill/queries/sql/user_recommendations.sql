SELECT
    segment_filter,
    row_number() OVER (PARTITION BY segment_filter ORDER BY monetary DESC, user_id)::INT AS list_rank,
    * EXCLUDE (segment_filter)
FROM (SELECT *, unnest(['ALL', segment_label]) AS segment_filter FROM (${user_segments}))
QUALIFY list_rank <= 20
