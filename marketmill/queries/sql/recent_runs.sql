SELECT run_id, status, started_at, stopped_at
FROM (${run_status_report})
ORDER BY started_at DESC, run_id DESC
LIMIT 10
