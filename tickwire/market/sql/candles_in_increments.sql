-- The candles that either of the two runs takes in.
-- uses: countable_candles, lookback
SELECT countable_candles.*
FROM countable_candles, lookback
WHERE process_at < TIMESTAMP '2025-06-10' OR first_day IS NULL OR open_time >= first_day
