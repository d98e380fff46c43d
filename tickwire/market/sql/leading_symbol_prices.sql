-- The closing prices of the three most recently traded symbols.
-- uses: daily_bars
WITH ranked AS (
    SELECT symbol, row_number() OVER (ORDER BY max(trade_date) DESC, symbol)::INTEGER AS symbol_rank
    FROM daily_bars
    GROUP BY symbol
)
SELECT
    symbol,
    symbol_rank,
    trade_date,
    (row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1)::INTEGER AS position,
    daily_close
FROM daily_bars JOIN ranked USING (symbol)
WHERE symbol_rank <= 3
