WITH compared AS (
    SELECT *,
        count(*) FILTER (NOT flagged) OVER series AS agreements,
        lead(observed_at) OVER series AS next_at
    FROM {divergence_history}
    WHERE primary_price > 0 AND secondary_price IS NOT NULL
    WINDOW series AS (PARTITION BY symbol ORDER BY observed_at)
)
SELECT symbol, min(observed_at) AS started_at, max(observed_at) AS last_at, count(*) AS ticks,
    max(diff_pct) AS max_diff_pct, last(next_at ORDER BY observed_at) AS resolved_at
FROM compared
WHERE flagged
GROUP BY symbol, agreements
