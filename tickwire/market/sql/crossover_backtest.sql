-- Each symbol's account when it is held between crossings, and when it is held throughout.
-- uses: daily_bars, average_crossovers
WITH moves AS (
    SELECT
        symbol,
        bars.trade_date,
        lag(bars.daily_close) OVER (PARTITION BY symbol ORDER BY bars.trade_date) AS previous,
        if(bars.daily_close > 0 AND previous > 0, bars.daily_close / previous, 1) AS growth,
        coalesce(direction = 'up', false) AS is_held
    FROM daily_bars AS bars
    ASOF LEFT JOIN (SELECT * RENAME (symbol AS crossed) FROM average_crossovers) AS crossings
        ON symbol = crossed AND bars.trade_date > crossings.trade_date
),
accounts AS (
    SELECT
        *,
        100 * product(if(is_held, growth, 1)) OVER (PARTITION BY symbol ORDER BY trade_date) AS value
    FROM moves
),
shares AS (
    SELECT *, value / max(value) OVER (PARTITION BY symbol ORDER BY trade_date) AS share
    FROM accounts
)
SELECT
    symbol,
    count(*) AS bar_count,
    count(*) FILTER (is_held) AS held_count,
    (
        SELECT count(*) FROM average_crossovers AS crossings
        WHERE crossings.symbol = shares.symbol AND direction = 'up'
    ) AS entry_count,
    arg_max(value, trade_date) AS final_value,
    100 * product(growth) AS buy_and_hold_value,
    min(share) AS lowest_share_of_peak
FROM shares
GROUP BY symbol
