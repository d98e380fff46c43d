-- Ridge regression per symbol, solving its three normal equations by elimination.
-- uses: news_impact
WITH examples AS (
    SELECT
        today.symbol,
        today.analysis_date,
        today.sentiment_score::DOUBLE AS s,
        today.price_change_pct::DOUBLE AS p,
        tomorrow.price_change_pct AS actual_change_pct
    FROM news_impact AS today
    LEFT JOIN news_impact AS tomorrow
        ON tomorrow.symbol = today.symbol AND tomorrow.analysis_date = today.analysis_date + 1
    WHERE today.price_change_pct IS NOT NULL
),
models AS (
    SELECT
        symbol,
        count(*) AS n,
        n * var_pop(s) + 1 AS ss,
        n * var_pop(p) + 1 AS pp,
        n * covar_pop(s, p) AS sp,
        n * covar_pop(s, actual_change_pct) AS sy,
        n * covar_pop(p, actual_change_pct) AS py,
        (py - sp * sy / ss) / (pp - sp * sp / ss) AS c,
        (sy - sp * c) / ss AS b,
        avg(actual_change_pct) - b * avg(s) - c * avg(p) AS a
    FROM examples
    WHERE actual_change_pct IS NOT NULL AND analysis_date < DATE '2025-06-01'
    GROUP BY symbol
)
SELECT
    symbol,
    analysis_date,
    coalesce(n, 0) AS training_count,
    CASE WHEN n >= 10 THEN a + b * s + c * p END AS predicted_change_pct,
    actual_change_pct
FROM examples LEFT JOIN models USING (symbol)
WHERE analysis_date >= DATE '2025-06-01'
