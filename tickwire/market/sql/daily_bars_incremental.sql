-- The bars after a first run and one increment, each stamped by the run that last wrote it.
-- uses: lookback, candles_in_increments as countable_candles, daily_bars
SELECT
    daily_bars.*,
    if(trade_date < first_day, TIMESTAMP '2025-06-10', TIMESTAMP '2025-07-01') AS processed_dttm
FROM daily_bars, lookback
