-- The neighbouring open times of a series that lie more than one length apart.
-- uses: interval_lengths
SELECT
    symbol,
    candle_interval,
    lag(open_time) OVER (PARTITION BY symbol, candle_interval ORDER BY open_time)
        + to_minutes(minutes) AS gap_start,
    open_time AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start) - 1) // (minutes::BIGINT * 60000000) + 1
        AS missing_candles
FROM candles JOIN interval_lengths USING (candle_interval)
WHERE symbol IS NOT NULL AND open_time IS NOT NULL
QUALIFY gap_start < gap_end
