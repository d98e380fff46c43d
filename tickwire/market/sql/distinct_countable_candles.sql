-- Of the countable candles that share series and open time, the one with the smallest id.
-- uses: countable_candles
SELECT *
FROM countable_candles
WHERE candle_interval IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, candle_interval, open_time ORDER BY candle_id) = 1
