-- Each table's checks, hidden for the layers after the first that fails.
-- uses: stage_candles as candles, stage_articles as articles, check_suite, table_coverage
WITH layers (table_name, layer, place) AS (
    VALUES
        ('candles', 'stg', 1), ('articles', 'stg', 1),
        ('daily_bars', 'ods', 2), ('enriched_news', 'ods', 2),
        ('market_overview', 'dm', 3), ('news_impact', 'dm', 3)
),
checked AS (
    SELECT table_name, layer, place, row_count AS written, count(*) FILTER (failures > 0) AS failed
    FROM layers JOIN table_coverage USING (table_name) JOIN check_suite USING (table_name)
    GROUP BY table_name, layer, place, row_count
),
gate AS (SELECT coalesce(min(place) FILTER (failed > 0), 3) AS last_built FROM checked)
SELECT
    table_name,
    layer,
    CASE WHEN place > last_built THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'passed' END
        AS status,
    if(place <= last_built, written, NULL) AS row_count,
    if(place <= last_built, failed, NULL) AS failed_checks
FROM checked, gate
