-- Each day's sentiment beside each symbol's move.
-- uses: daily_sentiment, daily_bars
SELECT
    coalesce(trade_date, news_date) AS analysis_date,
    symbol,
    coalesce(news_count, 0) AS news_count,
    coalesce(positive_news, 0) AS positive_news,
    coalesce(negative_news, 0) AS negative_news,
    coalesce(sentiment_score, 0) AS sentiment_score,
    coalesce(positive_ratio, 0)::DECIMAL(5, 2) AS positive_ratio,
    price_change_pct,
    daily_volume,
    CASE sign(sentiment_score) * sign(price_change_pct)
        WHEN 1 THEN 'positive_correlation'
        WHEN -1 THEN 'negative_correlation'
        ELSE 'no_correlation'
    END AS sentiment_price_correlation
FROM daily_bars FULL JOIN daily_sentiment ON news_date = trade_date
