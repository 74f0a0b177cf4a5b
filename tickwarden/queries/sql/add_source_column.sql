SELECT *, 'primary' AS source FROM legacy_prices
