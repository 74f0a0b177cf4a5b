SELECT source, symbol, observed_at, price, batch_id, pos
FROM {_waiting_ticks}
QUALIFY row_number() OVER (PARTITION BY source, symbol, observed_at ORDER BY batch_id, pos) = 1
