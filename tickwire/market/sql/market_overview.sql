-- Each symbol's newest bar with its rounded moving figures.
-- uses: moving_figures
SELECT
    symbol,
    trade_date AS last_update_date,
    daily_close AS current_price,
    daily_volume AS volume_24h,
    daily_trades_count AS trades_24h,
    price_change_pct AS daily_change_pct,
    (cents_7::DECIMAL(18, 0) * 0.01)::DECIMAL(15, 2) AS ma_7d,
    (cents_30::DECIMAL(18, 0) * 0.01)::DECIMAL(15, 2) AS ma_30d,
    rounded_volatility AS volatility_7d,
    trend_indicator
FROM moving_figures
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
