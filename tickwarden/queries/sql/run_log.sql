WITH starts AS (
    SELECT * FROM run_events WHERE kind = 'start'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at, event_id) = 1
), finishes AS (
    SELECT * FROM run_events WHERE kind = 'finish'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC, event_id DESC) = 1
), runs AS (
    SELECT * FROM etl_logs
    UNION ALL
    SELECT run_id, list_id, event_at, NULL, 0, 0, 'RUNNING', NULL, NULL
    FROM starts ANTI JOIN etl_logs ON run_id = id
)
SELECT runs.* FROM runs ANTI JOIN finishes ON run_id = id
UNION ALL
SELECT id, runs.list_id, run_start, f.event_at, f.records_processed, f.records_inserted, f.status,
    f.error_message, f.api_latency_ms
FROM runs JOIN finishes f ON run_id = id
