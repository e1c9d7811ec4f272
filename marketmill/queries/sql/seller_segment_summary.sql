SELECT segment_label, count(*) AS seller_count, avg(composite_score) AS avg_score
FROM (${seller_scores})
GROUP BY segment_label
ORDER BY avg_score DESC, segment_label
