-- Each envelope with its symbol or feed, if it names one as text.
SELECT
    table_name,
    process_at,
    try(if(json_type(data, path) = 'VARCHAR', json_extract_string(data, path), NULL)) AS series
FROM (
    SELECT 'raw_candles' AS table_name, '$.symbol' AS path, process_at, data FROM raw_candles
    UNION ALL
    SELECT 'raw_articles', '$.source', process_at, data FROM raw_articles
)
