-- Each symbol's moves against the sentiment of up to three days before and after.
-- uses: daily_bars, daily_sentiment
WITH pairs AS (
    SELECT
        symbol,
        lag_days,
        if(sentiment_score IS NOT NULL, price_change_pct, NULL) AS y,
        if(price_change_pct IS NOT NULL, sentiment_score, NULL) AS x
    FROM (SELECT *, unnest([-3, -2, -1, 0, 1, 2, 3]) AS lag_days FROM daily_bars)
    LEFT JOIN daily_sentiment ON news_date = trade_date - lag_days
)
SELECT
    symbol,
    lag_days,
    count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM pairs
GROUP BY symbol, lag_days
