-- The bars that close outside the range of the seven before them.
-- uses: daily_bars
SELECT
    symbol,
    trade_date,
    CASE
        WHEN daily_close > max(daily_high) OVER earlier THEN 'up'
        WHEN daily_close < min(daily_low) OVER earlier THEN 'down'
    END AS direction,
    daily_close,
    daily_volume / nullif(avg(daily_volume) OVER earlier, 0) AS volume_ratio,
    7 * daily_volume > sum(daily_volume) OVER earlier AS is_confirmed
FROM daily_bars
WINDOW earlier AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 7 AND direction IS NOT NULL
