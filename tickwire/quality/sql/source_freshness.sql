-- The age of the newest load of each raw table and series.
-- uses: envelope_series
SELECT
    *,
    (epoch_us(TIMESTAMP '2025-07-01') - epoch_us(last_loaded_at)) / 3600000000 AS age_hours,
    CASE
        WHEN age_hours IS NULL OR age_hours > 24 THEN 'error'
        WHEN age_hours > 12 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM (
    SELECT table_name, series, max(process_at) AS last_loaded_at
    FROM envelope_series
    WHERE series IS NOT NULL
    GROUP BY table_name, series
    UNION ALL
    SELECT 'raw_candles', NULL, max(process_at) FROM raw_candles
    UNION ALL
    SELECT 'raw_articles', NULL, max(process_at) FROM raw_articles
)
