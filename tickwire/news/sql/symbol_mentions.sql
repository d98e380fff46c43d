-- One row per article and distinct category, spelled as a symbol would be.
-- uses: enriched_news
SELECT *, unnest(list_distinct([upper(trim(tag, ' ')) FOR tag IN categories])) AS symbol
FROM enriched_news
