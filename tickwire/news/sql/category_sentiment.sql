-- Articles, feeds and tone per category.
-- uses: enriched_news
SELECT
    category,
    count(*) AS news_count,
    count(*) FILTER (sentiment = 'positive') AS positive_news,
    count(*) FILTER (sentiment = 'negative') AS negative_news,
    positive_news - negative_news AS sentiment_score,
    count(DISTINCT source) AS source_count,
    max(pub_date) AS last_pub_date
FROM (
    SELECT *, unnest(list_distinct([lower(trim(tag, ' ')) FOR tag IN categories])) AS category
    FROM enriched_news
)
WHERE category <> ''
GROUP BY category
