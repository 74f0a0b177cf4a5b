SELECT count(*) AS row_count FROM primary_prices
