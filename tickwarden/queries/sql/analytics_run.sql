SELECT * EXCLUDE (created_at, updated_at, action)
FROM {upsert_daily_summary}
WHERE trade_date >= DATE '2025-10-29'
