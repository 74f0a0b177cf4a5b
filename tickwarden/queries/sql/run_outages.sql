WITH closed AS (
    SELECT *,
        count(*) FILTER (status = 'SUCCESS') OVER series AS successes,
        lead(run_start) OVER series AS next_start
    FROM etl_logs
    WHERE status IN ('SUCCESS', 'FAILED')
    WINDOW series AS (PARTITION BY list_id ORDER BY run_start, id)
)
SELECT list_id, first(id ORDER BY run_start, id) AS first_run_id,
    min(run_start) AS started_at, max(run_start) AS last_failed_at, count(*) AS failed_runs,
    first(error_message ORDER BY run_start, id) AS first_error,
    last(next_start ORDER BY run_start, id) AS recovered_at
FROM closed
WHERE status = 'FAILED'
GROUP BY list_id, successes
