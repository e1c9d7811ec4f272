WITH gaps AS (
    SELECT *, arrived_at >= lag(arrived_at) OVER counter + INTERVAL 48 HOUR AS starts_again
    FROM (${counter_updates})
    WINDOW counter AS (PARTITION BY pk, sk ORDER BY arrived_at)
),
last_life AS (
    FROM gaps
    QUALIFY arrived_at >= coalesce(max(arrived_at) FILTER (starts_again) OVER (PARTITION BY pk, sk), arrived_at)
)
SELECT
    pk,
    sk,
    sum(increment)::DECIMAL(22, 2) AS metric_value,
    max(arrived_at) AS last_updated,
    max(arrived_at) + INTERVAL 48 HOUR AS expires_at
FROM last_life
GROUP BY pk, sk
HAVING expires_at > (SELECT max(arrived_at) FROM stream_records)
