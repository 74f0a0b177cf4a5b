WITH expected AS (SELECT symbol, unnest([0, 1]) AS feed FROM watchlist)
SELECT symbol, if(expected.feed = 0, 'primary', 'secondary') AS feed,
    max(observed_at) AS last_observed,
    floor((epoch_us(TIMESTAMPTZ '2025-11-05 14:30:00+00') - epoch_us(last_observed)) / 1e6)::BIGINT
        AS age_seconds,
    count(*) FILTER (observed_at > TIMESTAMPTZ '2025-11-04 14:30:00+00') AS ticks_24h,
    count(*) FILTER (created_at > observed_at + INTERVAL 60 SECONDS) AS late_ticks
FROM expected LEFT JOIN {_pooled} USING (symbol, feed)
GROUP BY symbol, expected.feed
