SELECT
    coalesce(errors[1], 'valid') AS verdict,
    coalesce(runs.status, 'NOT_RUN') AS status,
    count(*) AS requests,
    coalesce(sum(epoch_us(stopped_at) - epoch_us(started_at)), 0) / 1e6 AS run_seconds
FROM (${validate_ingest_requests}) LEFT JOIN (${run_status_report}) AS runs ON run_id = request_id
GROUP BY 1, 2
