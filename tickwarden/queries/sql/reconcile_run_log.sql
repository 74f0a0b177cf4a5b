WITH owned AS (
    SELECT is_stored, last(runs.id ORDER BY run_start, runs.id) AS id
    FROM (
        SELECT id AS row_id, symbol, observed_at, true AS is_stored FROM primary_prices
        UNION ALL
        SELECT id, symbol, observed_at, false FROM quality_rejects
    )
    JOIN watchlist USING (symbol)
    JOIN etl_logs runs USING (list_id)
    WHERE observed_at BETWEEN run_start AND coalesce(run_end, run_start + INTERVAL 60 SECONDS)
    GROUP BY is_stored, row_id
)
SELECT id, list_id, status, records_inserted,
    count(*) FILTER (is_stored) AS stored,
    count(*) FILTER (NOT is_stored) AS rejected,
    CASE sign(stored - records_inserted)
        WHEN 0 THEN 'equal' WHEN -1 THEN 'fewer_stored' WHEN 1 THEN 'more_stored' ELSE 'unknown'
    END AS finding
FROM etl_logs LEFT JOIN owned USING (id)
GROUP BY id, list_id, status, records_inserted
