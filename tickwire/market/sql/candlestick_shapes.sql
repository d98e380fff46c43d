-- What it takes to draw each bar.
-- uses: daily_bars
SELECT
    symbol,
    trade_date,
    (row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1)::INTEGER AS position,
    if(daily_close >= daily_open, 'up', 'down') AS direction,
    least(daily_open, daily_close) AS body_bottom,
    abs(price_change_abs) AS body_height,
    daily_low AS wick_low,
    daily_high AS wick_high,
    daily_volume
FROM daily_bars
