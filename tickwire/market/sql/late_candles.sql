-- The candles that arrived after the first run and lie before the look-back.
-- uses: countable_candles, lookback
SELECT
    candle_id, symbol, candle_interval, open_time, process_at, trade_date,
    (first_day - trade_date)::INTEGER AS days_behind
FROM countable_candles, lookback
WHERE process_at >= TIMESTAMP '2025-06-10' AND trade_date < first_day
