-- Sentiment counts of the ten latest days with news.
-- uses: daily_sentiment
SELECT
    news_date,
    (row_number() OVER (ORDER BY news_date) - 1)::INTEGER AS position,
    positive_news AS positive,
    negative_news AS negative,
    neutral_news AS neutral
FROM (SELECT * FROM daily_sentiment ORDER BY news_date DESC LIMIT 10)
