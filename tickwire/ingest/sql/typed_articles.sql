-- Every accepted article envelope as a staged row.
-- uses: accepted_envelopes
SELECT
    id AS news_id,
    process_at,
    TIMESTAMP '2025-07-01' AS processed_dttm,
    v['guid'] AS guid,
    v['source'] AS source,
    v['title'] AS title,
    v['link'] AS link,
    v['description'] AS description,
    try_cast(v['pub_date'] AS TIMESTAMP) AS pub_date,
    from_json(v['categories'], '["VARCHAR"]') AS categories,
    try_cast(v['created_at'] AS TIMESTAMP) AS created_at
FROM accepted_envelopes
WHERE table_name = 'raw_articles'
