-- The daily bars, newest first, under reporting names.
-- uses: daily_bars
SELECT
    row_number() OVER (ORDER BY trade_date DESC, symbol) AS position,
    trade_date AS report_date,
    symbol,
    COLUMNS('daily_(open|high|low|close)') AS '\1_price',
    daily_volume AS total_volume,
    price_change_pct
FROM daily_bars
