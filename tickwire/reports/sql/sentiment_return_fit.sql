-- Each day's means, with the least-squares line through them.
-- uses: news_impact
WITH days AS (
    SELECT analysis_date, avg(sentiment_score) AS x, avg(price_change_pct) AS y
    FROM news_impact
    GROUP BY analysis_date
),
line AS (
    SELECT
        CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
        CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
    FROM days
    WHERE y IS NOT NULL
)
SELECT
    analysis_date, x AS mean_score, y AS mean_change_pct, slope, intercept,
    intercept + slope * x AS fitted_change_pct
FROM days, line
