-- Articles and mean title length per day and sentiment.
-- uses: enriched_news
SELECT
    pub_date_only AS news_date,
    sentiment,
    count(*) AS news_count,
    avg(title_length) AS avg_title_length
FROM enriched_news
WHERE pub_date_only IS NOT NULL
GROUP BY pub_date_only, sentiment
