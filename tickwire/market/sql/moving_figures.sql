-- Each bar with its moving figures, rounded and compared as fractions of whole numbers.
-- uses: daily_bars
WITH in_units AS (
    SELECT
        *,
        (daily_close * 100000000)::HUGEINT AS price,
        (price_change_pct * 100)::HUGEINT AS change
    FROM daily_bars
),
sums AS (
    SELECT
        *,
        sum(price) OVER week AS sum_7,
        count(*) OVER week AS count_7,
        sum(price) OVER month AS sum_30,
        count(*) OVER month AS count_30,
        count(change) OVER week AS changes,
        sum(change) OVER week AS change_sum,
        sum(change * change) OVER week AS change_squares
    FROM in_units
    WINDOW
        week AS (PARTITION BY symbol ORDER BY trade_date ROWS 6 PRECEDING),
        month AS (PARTITION BY symbol ORDER BY trade_date ROWS 29 PRECEDING)
)
SELECT
    *,
    sum_7 / count_7 / 1e8 AS ma_7d,
    sum_30 / count_30 / 1e8 AS ma_30d,
    sign(sum_7) * ((abs(sum_7) + count_7 * 500000) // (count_7 * 1000000)) AS cents_7,
    sign(sum_30) * ((abs(sum_30) + count_30 * 500000) // (count_30 * 1000000)) AS cents_30,
    sqrt((changes * change_squares - change_sum * change_sum) / nullif(changes * (changes - 1), 0))
        AS deviation,
    (floor(deviation + 0.5)::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS rounded_volatility,
    sign(sum_7 * count_30 - sum_30 * count_7) AS side,
    CASE
        WHEN price * count_7 > sum_7 AND side > 0 THEN 'uptrend'
        WHEN price * count_7 < sum_7 AND side < 0 THEN 'downtrend'
        ELSE 'sideways'
    END AS trend_indicator
FROM sums
