SELECT symbol,
    PERCENT[abs(ours.price::DECIMAL(19,8) - theirs.price); ours.price] AS diff_pct,
    diff_pct > 1 AS flagged
FROM {_latest_primary} ours LEFT JOIN {_latest_secondary} theirs USING (symbol)
