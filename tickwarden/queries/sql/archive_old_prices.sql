SELECT if(created_at < TIMESTAMPTZ '2025-11-01 00:00:00+00', 'archive', 'live') AS tier,
    date_trunc('month', timezone('UTC', created_at))::DATE AS month_start,
    symbol, count(*) AS row_count, sum(price) AS price_sum
FROM primary_prices
GROUP BY 1, 2, 3
