SELECT symbol, price, observed_at, source, batch_id
FROM {filter_watchlist}
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY observed_at DESC, source DESC, batch_id, pos
) = 1
