-- The staged candles that pass their checks.
-- uses: stage_candles
SELECT *
FROM stage_candles
WHERE candle_interval IN ('1m', '5m', '15m', '1h', '4h', '1d')
    AND symbol IS NOT NULL AND open_time IS NOT NULL AND close_time IS NOT NULL
    AND open_price + high_price + low_price + close_price + volume IS NOT NULL
