-- The ids by which layers hold them.
WITH sightings (kind, layer, id, process_at) AS (
    SELECT 'candles', 'docs', doc_id, NULL FROM candle_docs
    UNION ALL SELECT 'candles', 'raw', id, process_at FROM raw_candles
    UNION ALL SELECT 'candles', 'staged', candle_id, process_at FROM candles
    UNION ALL SELECT 'articles', 'docs', doc_id, NULL FROM article_docs
    UNION ALL SELECT 'articles', 'raw', id, process_at FROM raw_articles
    UNION ALL SELECT 'articles', 'staged', news_id, process_at FROM articles
),
ids AS (
    SELECT
        kind,
        id,
        bool_or(layer = 'docs') AS in_docs,
        bool_or(layer = 'raw') AS in_raw,
        bool_or(layer = 'staged') AS in_staged,
        max(process_at) FILTER (layer = 'raw') AS loaded_at,
        max(max(process_at) FILTER (layer = 'staged')) OVER (PARTITION BY kind) AS high_water
    FROM sightings
    GROUP BY kind, id
)
SELECT
    kind, in_docs, in_raw, in_staged,
    count(*) AS id_count,
    count(*) FILTER (NOT in_staged AND loaded_at <= high_water) AS stranded_count
FROM ids
WHERE id <> ''
GROUP BY kind, in_docs, in_raw, in_staged
