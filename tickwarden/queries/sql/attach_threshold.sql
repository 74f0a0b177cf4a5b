SELECT batch_id, pos, symbol, price, threshold FROM {validate_prices}
