-- The bars of all candles, stamped by the later run wherever a candle came after the earlier one.
-- uses: countable_candles, daily_bars
SELECT
    daily_bars.*,
    if(loaded_at < TIMESTAMP '2025-06-10', TIMESTAMP '2025-06-10', TIMESTAMP '2025-07-01')
        AS processed_dttm
FROM daily_bars
JOIN (SELECT symbol, trade_date, max(process_at) AS loaded_at FROM countable_candles GROUP BY ALL)
    USING (symbol, trade_date)
