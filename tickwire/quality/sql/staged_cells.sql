-- The checked columns of the staged tables, one value to a row.
SELECT 'candles' AS table_name, row_id, column_name, value
FROM (SELECT candle_id AS row_id, COLUMNS(*)::VARCHAR FROM candles)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    candle_id, symbol, candle_interval, open_time, close_time,
    open_price, high_price, low_price, close_price, volume, process_at
))
UNION ALL
SELECT 'articles', row_id, column_name, value
FROM (SELECT news_id AS row_id, COLUMNS(*)::VARCHAR FROM articles)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    news_id, guid, source, title, link, pub_date, process_at
))
