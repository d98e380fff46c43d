-- Articles per feed, weekday and hour.
-- uses: enriched_news
SELECT
    source,
    pub_day_of_week,
    pub_hour,
    count(*) AS news_count,
    count(*) FILTER (sentiment = 'positive') - count(*) FILTER (sentiment = 'negative')
        AS sentiment_score,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY source) AS share_pct
FROM enriched_news
WHERE pub_date IS NOT NULL
GROUP BY source, pub_day_of_week, pub_hour
