WITH labelled AS (
    SELECT *,
        CASE
            WHEN status <> 'FAILED' THEN NULL
            WHEN regexp_matches(error_message, '^API(_TIMEOUT| timeout)') THEN 'timeout'
            WHEN regexp_matches(error_message, '^HTTP(_| error)') THEN 'http'
            ELSE 'other'
        END AS failure
    FROM etl_logs
)
SELECT list_id, timezone('UTC', run_start)::DATE AS run_date, count(*) AS runs,
    count(*) FILTER (status = 'SUCCESS') AS succeeded,
    count(*) FILTER (status = 'FAILED') AS failed,
    count(*) FILTER (status = 'RUNNING') AS running,
    PERCENT[succeeded; runs] AS success_pct,
    count(*) FILTER (failure = 'timeout') AS timeouts,
    count(*) FILTER (failure = 'http') AS http_errors,
    count(*) FILTER (failure = 'other') AS other_errors,
    coalesce(sum(records_processed), 0)::BIGINT AS records_processed,
    coalesce(sum(records_inserted), 0)::BIGINT AS records_inserted,
    avg(api_latency_ms) FILTER (status = 'SUCCESS') AS avg_latency_ms
FROM labelled
GROUP BY 1, 2
