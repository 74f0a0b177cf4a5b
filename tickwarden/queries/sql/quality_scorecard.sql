WITH kept AS (
    SELECT symbol, timezone('UTC', observed_at)::DATE AS trade_date,
        count(*) AS stored, count(*) FILTER (price <= 0) AS stored_non_positive
    FROM primary_prices
    GROUP BY 1, 2
), refused AS (
    SELECT symbol, timezone('UTC', observed_at)::DATE AS trade_date,
        count(*) AS rejected,
        count(*) FILTER (reject_reason = 'PRICE_ZERO_OR_NEGATIVE') AS non_positive,
        count(*) FILTER (reject_reason = 'PRICE_DROP_ANOMALY') AS drops,
        count(*) FILTER (reject_reason = 'PRICE_SPIKE_ANOMALY') AS spikes
    FROM quality_rejects
    GROUP BY 1, 2
), days AS (
    SELECT symbol, trade_date,
        coalesce(stored, 0) AS stored, coalesce(stored_non_positive, 0) AS stored_non_positive,
        coalesce(rejected, 0) AS rejected, coalesce(non_positive, 0) AS non_positive,
        coalesce(drops, 0) AS drops, coalesce(spikes, 0) AS spikes
    FROM kept FULL JOIN refused USING (symbol, trade_date)
)
SELECT *, PERCENT[rejected; stored + rejected] AS reject_pct FROM days
