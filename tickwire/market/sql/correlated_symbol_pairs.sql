-- Every pair of symbols with 30 common days and an absolute correlation above 0.5.
-- uses: daily_bars
WITH moves AS (
    SELECT symbol, trade_date, price_change_pct AS change
    FROM daily_bars
    WHERE price_change_pct IS NOT NULL
)
SELECT
    a.symbol AS symbol_a,
    b.symbol AS symbol_b,
    count(*) AS common_days,
    corr(a.change, b.change) AS r
FROM moves AS a JOIN moves AS b ON a.trade_date = b.trade_date AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
HAVING common_days >= 30 AND abs(r) > 0.5
    AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
