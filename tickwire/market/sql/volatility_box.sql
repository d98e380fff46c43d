-- Box-plot figures of the rounded volatility. In hundredths, doubles hold the fences exactly.
-- uses: moving_figures
WITH points AS (
    SELECT symbol, rounded_volatility AS value, (rounded_volatility * 100)::HUGEINT::DOUBLE AS x
    FROM moving_figures
    WHERE rounded_volatility IS NOT NULL
),
quartiles AS (
    SELECT symbol, quantile_cont(x, [0.25, 0.5, 0.75]) AS q FROM points GROUP BY symbol
),
fenced AS (
    SELECT *, x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM points JOIN quartiles USING (symbol)
)
SELECT
    symbol,
    count(*) AS value_count,
    q[1] / 100 AS q1,
    q[2] / 100 AS median,
    q[3] / 100 AS q3,
    min(value) FILTER (inside) AS whisker_low,
    max(value) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outlier_count
FROM fenced
GROUP BY symbol, q
