SELECT * FROM {_waiting_ticks} SEMI JOIN watchlist USING (symbol)
