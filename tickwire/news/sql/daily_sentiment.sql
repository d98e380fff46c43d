-- Each day's headlines by sentiment.
-- uses: enriched_news
SELECT
    pub_date_only AS news_date,
    count(*) AS news_count,
    count(*) FILTER (sentiment = 'positive') AS positive_news,
    count(*) FILTER (sentiment = 'negative') AS negative_news,
    count(*) FILTER (sentiment = 'neutral') AS neutral_news,
    positive_news - negative_news AS sentiment_score,
    ((20000 * positive_news + news_count) // (2 * news_count) * 0.01)::DECIMAL(5, 2)
        AS positive_ratio
FROM enriched_news
WHERE pub_date_only IS NOT NULL
GROUP BY pub_date_only
