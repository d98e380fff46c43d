-- The first day that the run after 10 June recomputes; null if that run found no bars.
-- uses: countable_candles
SELECT max(trade_date) - 1 AS first_day
FROM countable_candles
WHERE process_at < TIMESTAMP '2025-06-10'
