WITH fresh AS (
    SELECT *, TIMESTAMPTZ '2025-11-05 14:30:00+00' AS now
    FROM {daily_ohlc}
    WHERE trade_date = DATE '2025-11-04'
)
SELECT fresh.* EXCLUDE (now), if(id IS NULL, now, created_at) AS created_at, now AS updated_at,
    if(id IS NULL, 'inserted', 'updated') AS action
FROM fresh LEFT JOIN daily_summary USING (symbol, trade_date)
UNION ALL
SELECT bars.*, created_at, updated_at, 'kept'
FROM {_stored_bars} bars
JOIN daily_summary USING (symbol, trade_date)
ANTI JOIN fresh USING (symbol, trade_date)
