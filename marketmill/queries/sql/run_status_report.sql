SELECT
    run_id,
    coalesce(arg_max(outcome, seq) FILTER (outcome IS NOT NULL), 'RUNNING') AS status,
    min(event_time) AS started_at,
    arg_max(event_time, seq) FILTER (outcome IS NOT NULL) AS stopped_at,
    arg_max_null(step_name, seq) FILTER (event_type IN ('TaskStateEntered', 'ParallelStateEntered')) AS current_step,
    coalesce(
        arg_max_null(error_text, seq) FILTER (event_type = 'TaskFailed'),
        arg_max_null(error_text, seq) FILTER (event_type = 'ExecutionFailed')
    ) AS last_error
FROM (
    SELECT *, CASE event_type
        WHEN 'ExecutionSucceeded' THEN 'SUCCEEDED'
        WHEN 'ExecutionFailed' THEN 'FAILED'
        WHEN 'ExecutionAborted' THEN 'ABORTED'
        WHEN 'ExecutionTimedOut' THEN 'TIMED_OUT'
    END AS outcome
    FROM run_events
)
GROUP BY run_id
