-- The bars that reverse and engulf the day before.
-- uses: daily_bars
SELECT
    bar.symbol,
    bar.trade_date,
    if(bar.price_change_abs > 0, 'bullish_engulfing', 'bearish_engulfing') AS pattern,
    bar.price_change_pct,
    later.price_change_pct AS next_change_pct
FROM daily_bars AS bar
JOIN daily_bars AS prior ON prior.symbol = bar.symbol AND prior.trade_date = bar.trade_date - 1
LEFT JOIN daily_bars AS later ON later.symbol = bar.symbol AND later.trade_date = bar.trade_date + 1
WHERE sign(bar.price_change_abs) * sign(prior.price_change_abs) = -1
    AND least(bar.daily_open, bar.daily_close) <= least(prior.daily_open, prior.daily_close)
    AND greatest(bar.daily_open, bar.daily_close) >= greatest(prior.daily_open, prior.daily_close)
    AND abs(bar.price_change_abs) > abs(prior.price_change_abs)
