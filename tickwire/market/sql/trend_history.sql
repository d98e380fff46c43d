-- Every bar with its unrounded moving figures.
-- uses: moving_figures
SELECT
    symbol, trade_date, daily_close, ma_7d, ma_30d,
    deviation / 100 AS volatility_7d,
    trend_indicator
FROM moving_figures
