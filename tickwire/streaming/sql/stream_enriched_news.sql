-- Every accepted envelope, enriched.
-- uses: typed_articles as articles, enriched_news
SELECT * FROM enriched_news
