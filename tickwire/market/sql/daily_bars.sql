-- One bar per symbol and day. The percentage is rounded in whole numbers, so ties are exact.
-- uses: countable_candles
WITH bars AS (
    SELECT
        symbol,
        trade_date,
        first(open_price ORDER BY
            open_time, close_time NULLS FIRST, process_at, open_price, close_price) AS daily_open,
        max(high_price) AS daily_high,
        min(low_price) AS daily_low,
        last(close_price ORDER BY
            open_time, close_time NULLS FIRST, process_at, open_price, close_price) AS daily_close,
        sum(volume)::DECIMAL(30, 8) AS daily_volume,
        sum(quote_asset_volume)::DECIMAL(30, 8) AS daily_quote_volume,
        sum(number_of_trades)::BIGINT AS daily_trades_count,
        count(*) AS candles_count
    FROM countable_candles
    GROUP BY symbol, trade_date
),
in_units AS (
    SELECT
        *,
        ((daily_close - daily_open) * 100000000)::HUGEINT AS change,
        nullif(daily_open * 100000000, 0)::HUGEINT AS base
    FROM bars
)
SELECT
    * EXCLUDE (change, base),
    ((sign(change) * sign(base) * ((20000 * abs(change) + abs(base)) // (2 * abs(base))))
        ::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS price_change_pct,
    (daily_close - daily_open)::DECIMAL(22, 8) AS price_change_abs
FROM in_units
