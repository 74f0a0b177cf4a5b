SELECT * FROM {_latest_primary} SEMI JOIN watchlist USING (symbol)
