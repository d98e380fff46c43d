-- The figures of the 24 hours up to each candle.
-- uses: distinct_countable_candles
SELECT
    symbol,
    candle_interval,
    open_time,
    count(*) OVER span AS candle_count,
    (sum(volume) OVER span)::DECIMAL(30, 8) AS volume_24h,
    (sum(number_of_trades) OVER span)::BIGINT AS trades_24h,
    max(high_price) OVER span AS high_24h,
    min(low_price) OVER span AS low_24h,
    sum(quote_asset_volume) OVER span
        / nullif(sum(volume) FILTER (quote_asset_volume IS NOT NULL) OVER span, 0) AS vwap_24h
FROM distinct_countable_candles
WINDOW span AS (
    PARTITION BY symbol, candle_interval ORDER BY epoch_us(open_time) RANGE 86399999999 PRECEDING
)
