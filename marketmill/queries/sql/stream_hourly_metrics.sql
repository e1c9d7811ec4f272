SELECT
    pk,
    sk,
    sum(increment)::DECIMAL(22, 2) AS metric_value,
    max(arrived_at) AS last_updated,
    max(arrived_at) + INTERVAL 48 HOUR AS expires_at
FROM (${counter_updates})
GROUP BY pk, sk
