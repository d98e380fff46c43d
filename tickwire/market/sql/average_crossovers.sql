-- The bars at which the short mean changes sides.
-- uses: moving_figures
SELECT symbol, trade_date, if(side > 0, 'up', 'down') AS direction, daily_close, ma_7d, ma_30d
FROM moving_figures
WHERE side <> 0
QUALIFY side <> lag(side) OVER (PARTITION BY symbol ORDER BY trade_date)
