WITH durations AS (
    SELECT run_id, coalesce(step_name, '') AS step_name, (
        arg_max(epoch_us(event_time), seq) FILTER (event_type IN ('TaskStateExited', 'ParallelStateExited'))
        - arg_min(epoch_us(event_time), seq) FILTER (event_type IN ('TaskStateEntered', 'ParallelStateEntered'))
    ) / 1e6 AS duration
    FROM run_events
    GROUP BY 1, 2
)
SELECT
    step_name,
    count(*) AS runs,
    count(*) FILTER (state = 'success') AS succeeded,
    count(*) FILTER (state = 'failed') AS failed,
    count(*) FILTER (state = 'running') AS running,
    avg(duration) AS avg_seconds,
    max(duration) AS max_seconds
FROM (${run_step_states}) LEFT JOIN durations USING (run_id, step_name)
GROUP BY step_name
