-- The staged articles after the newly loaded envelopes have been appended.
-- uses: typed_articles
SELECT * FROM articles
UNION ALL
SELECT *
FROM typed_articles
WHERE coalesce(process_at > (SELECT max(process_at) FROM articles), true)
