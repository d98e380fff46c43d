-- Each symbol's whole history in one row.
-- uses: daily_bars
SELECT
    symbol,
    min(trade_date) AS first_date,
    max(trade_date) AS last_date,
    count(*) AS day_count,
    min(daily_low) AS lowest_low,
    max(daily_high) AS highest_high,
    last(daily_close ORDER BY trade_date) AS latest_close,
    count(*) FILTER (daily_close >= daily_open) AS up_days,
    count(*) FILTER (daily_close < daily_open) AS down_days,
    100 * up_days / day_count AS up_pct,
    100 * down_days / day_count AS down_pct,
    max(price_change_pct) AS max_change_pct,
    min(price_change_pct) AS min_change_pct,
    avg(abs(price_change_pct)) AS mean_abs_change_pct,
    avg(daily_volume) AS mean_volume,
    max(daily_volume) AS peak_volume,
    first(trade_date ORDER BY daily_volume DESC, trade_date) AS peak_volume_date
FROM daily_bars
GROUP BY symbol
