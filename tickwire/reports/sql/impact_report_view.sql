-- The news mart, newest first, under reporting names.
-- uses: news_impact
SELECT
    row_number() OVER (ORDER BY analysis_date DESC, symbol) AS position,
    analysis_date AS report_date,
    symbol,
    news_count AS total_news,
    positive_news,
    negative_news,
    news_count - positive_news - negative_news AS neutral_news,
    sentiment_score AS avg_sentiment_score,
    price_change_pct AS avg_price_change_pct,
    sentiment_price_correlation
FROM news_impact
