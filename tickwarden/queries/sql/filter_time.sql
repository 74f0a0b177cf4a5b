SELECT period, symbol, count(*) AS ticks
FROM (
    SELECT symbol, unnest([
        CASE WHEN utc > TIMESTAMP '2025-11-05' THEN 'today' END,
        CASE WHEN utc::DATE = DATE '2025-11-04' THEN 'yesterday' END,
        CASE WHEN utc > TIMESTAMP '2025-11-04 14:30:00' THEN 'last_24_hours' END,
        CASE WHEN utc::DATE >= DATE '2025-10-29' THEN 'last_week' END
    ]) AS period
    FROM (SELECT symbol, timezone('UTC', observed_at) AS utc FROM {_pooled})
)
WHERE period IS NOT NULL
GROUP BY period, symbol
