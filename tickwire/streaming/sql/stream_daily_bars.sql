-- The stream ends where the batch job does.
-- uses: daily_bars
SELECT * FROM daily_bars
