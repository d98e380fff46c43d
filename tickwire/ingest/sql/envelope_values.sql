-- One row per envelope and known key that has a value, telling whether the value fits its column.
-- A further row, for the key '$', tells whether the envelope is a JSON object at all.
WITH envelopes AS (
    SELECT
        *,
        try(json_type(data)) = 'OBJECT' AS is_object,
        -- Numbers too long for a double are quoted, so that they keep their digits.
        regexp_replace(data, '(\w": ?)(-?[\d.]{16,})([,}])', '\1"\2"\3', 'g') AS exact
    FROM (
        SELECT 'raw_candles' AS table_name, id, process_at, data FROM raw_candles
        UNION ALL
        SELECT 'raw_articles', id, process_at, data FROM raw_articles
    )
),
fields AS (
    SELECT table_name, kind, unnest(names) AS field_name
    FROM (VALUES
        ('raw_candles', 'text', ['symbol', 'interval']),
        ('raw_candles', 'time', ['open_time', 'close_time', 'created_at']),
        ('raw_candles', 'count', ['number_of_trades']),
        ('raw_candles', 'amount', [
            'open', 'high', 'low', 'close', 'volume', 'quote_asset_volume',
            'taker_buy_base_asset_volume', 'taker_buy_quote_asset_volume'
        ]),
        ('raw_articles', 'text', ['guid', 'source', 'title', 'link', 'description']),
        ('raw_articles', 'time', ['pub_date', 'created_at']),
        ('raw_articles', 'texts', ['categories'])
    ) AS declared (table_name, kind, names)
),
extracted AS (
    SELECT
        *,
        json_extract(if(is_object, exact, '{}'), field_name) AS item,
        json_extract_string(item, '$') AS written,
        if(kind = 'time', regexp_extract(
            written, '^(\d{4}-\d\d-\d\d([T ][\d:.]+)?)(Z|[+-]\d\d(:?\d\d)?)?$', 1
        ), written) AS value
    FROM envelopes JOIN fields USING (table_name)
)
SELECT
    table_name, id, field_name, process_at, data, value,
    coalesce(CASE kind
        WHEN 'text' THEN json_type(item) NOT IN ('ARRAY', 'OBJECT')
        WHEN 'texts' THEN json_type(item) = 'ARRAY'
            AND NOT list_has_any(json_type(item, '$[*]'), ['ARRAY', 'OBJECT'])
        WHEN 'time' THEN try_cast(value AS TIMESTAMP) IS NOT NULL
        WHEN 'amount' THEN try_cast(value AS DECIMAL(20, 8)) IS NOT NULL
        WHEN 'count' THEN try_cast(value AS DECIMAL(38, 19)) = try_cast(value AS INTEGER)
    END, false) AS fits
FROM extracted
WHERE written IS NOT NULL
UNION ALL
SELECT table_name, id, '$', process_at, data, NULL, coalesce(is_object, false) FROM envelopes
