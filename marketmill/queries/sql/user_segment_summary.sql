SELECT segment_label, count(*) AS user_count, avg(monetary) AS avg_monetary
FROM (${user_segments})
GROUP BY segment_label
ORDER BY avg_monetary DESC, segment_label
