WITH events AS (
    SELECT DISTINCT run_id, seq, coalesce(step_name, '') AS named_step, CASE
        WHEN event_type IN ('TaskStateEntered', 'ParallelStateEntered') THEN 'running'
        WHEN event_type IN ('TaskStateExited', 'ParallelStateExited') THEN 'success'
        WHEN event_type IN ('TaskFailed', 'ExecutionFailed') THEN 'failed'
    END AS new_state
    FROM run_events
),
tracked AS (
    SELECT
        *,
        arg_max(named_step, seq) FILTER (new_state = 'running') OVER (PARTITION BY run_id ORDER BY seq) AS step_then,
        arg_max(named_step, seq) FILTER (new_state = 'running') OVER (PARTITION BY run_id) AS step_now
    FROM events
    WHERE new_state IS NOT NULL
)
SELECT
    run_id,
    if(new_state = 'failed', step_then, named_step) AS step_name,
    arg_max(new_state, seq) AS state,
    step_name IS NOT DISTINCT FROM step_now AS is_current
FROM tracked
WHERE step_name IS NOT NULL
GROUP BY run_id, step_name, step_now
