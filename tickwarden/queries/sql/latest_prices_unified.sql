SELECT symbol, price, observed_at, source
FROM {_pooled}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY observed_at DESC, feed DESC) = 1
