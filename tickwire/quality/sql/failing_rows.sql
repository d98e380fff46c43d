-- The staged records behind each failed check.
-- uses: staged_cells
SELECT
    table_name, row_id, column_name, 'not_null' AS check_name,
    count(*) AS row_count, NULL AS bad_value
FROM staged_cells
WHERE value IS NULL
GROUP BY table_name, row_id, column_name
UNION ALL
SELECT table_name, row_id, column_name, 'unique', count(*), NULL
FROM staged_cells
WHERE column_name IN ('candle_id', 'news_id')
GROUP BY table_name, row_id, column_name
HAVING count(*) > 1
UNION ALL
SELECT table_name, row_id, column_name, 'accepted_values', count(*), min(value)
FROM staged_cells
WHERE column_name = 'candle_interval' AND value NOT IN ('1m', '5m', '15m', '1h', '4h', '1d')
GROUP BY table_name, row_id, column_name
