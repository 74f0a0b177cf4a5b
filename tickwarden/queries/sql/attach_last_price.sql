SELECT batch_id, pos, symbol, price, last_price FROM {validate_prices}
