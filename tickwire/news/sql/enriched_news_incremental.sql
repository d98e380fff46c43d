-- The second run's articles, and those of the first whose id did not come again.
-- uses: enriched_news
WITH second_run AS (SELECT * FROM enriched_news WHERE process_at >= TIMESTAMP '2025-06-10')
SELECT *, TIMESTAMP '2025-07-01' AS processed_dttm FROM second_run
UNION ALL
SELECT *, TIMESTAMP '2025-06-10' FROM enriched_news ANTI JOIN second_run USING (news_id)
