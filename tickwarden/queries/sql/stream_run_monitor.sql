SELECT run_id,
    min(event_at) FILTER (kind = 'start') AS started_at,
    max(event_at) FILTER (kind = 'finish') AS finished_at,
    CASE
        WHEN started_at IS NULL THEN 'no_start'
        WHEN finished_at IS NULL THEN 'unfinished'
        WHEN finished_at > started_at + INTERVAL 60 SECONDS THEN 'overrun'
        ELSE 'on_time'
    END AS run_state
FROM run_events
WHERE kind IN ('start', 'finish')
GROUP BY run_id
