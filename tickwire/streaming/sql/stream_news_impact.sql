-- The stream ends where the batch job does.
-- uses: news_impact
SELECT * FROM news_impact
