-- The staged articles that pass their checks, one per id.
-- uses: stage_articles
SELECT *
FROM stage_articles
WHERE guid || source || title || link IS NOT NULL AND pub_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY news_id ORDER BY process_at DESC, pub_date DESC, title DESC
) = 1
