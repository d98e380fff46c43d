-- The thousand newest articles.
-- uses: enriched_news
SELECT
    row_number() OVER (
        ORDER BY pub_date DESC, news_id, title NULLS LAST,
            description_length NULLS LAST, categories_count NULLS LAST
    )::INTEGER AS position,
    news_id, pub_date, pub_date_only, title, sentiment,
    title_length, description_length, categories_count
FROM enriched_news
WHERE pub_date IS NOT NULL
QUALIFY position <= 1000
