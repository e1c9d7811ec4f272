SELECT sequence_no, shard, arrived_at, payload, reason, count(*) AS deliveries
FROM (${judged_records})
WHERE reason IS NOT NULL
GROUP BY ALL
