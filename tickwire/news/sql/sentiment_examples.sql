-- Up to three headlines per sentiment among the twenty newest.
-- uses: latest_news
WITH pool AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY sentiment ORDER BY position)::INTEGER AS place,
        count(*) OVER (PARTITION BY sentiment) AS pool_count
    FROM latest_news
    WHERE position <= 20
)
SELECT
    sentiment,
    place AS position,
    news_id,
    left(coalesce(title, ''), 80) || '...' AS preview,
    pool_count
FROM pool
WHERE place <= 3
