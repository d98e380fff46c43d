-- Size, symbols and range of dates of the eight tables.
-- uses: daily_bars, enriched_news, market_overview, news_impact
SELECT table_name, row_count, symbol_count, earliest::DATE AS first_date, latest::DATE AS last_date
FROM (
    SELECT 'raw_candles', count(*), NULL, min(process_at), max(process_at) FROM raw_candles
    UNION ALL
    SELECT 'raw_articles', count(*), NULL, min(process_at), max(process_at) FROM raw_articles
    UNION ALL
    SELECT 'candles', count(*), count(DISTINCT symbol), min(open_time), max(open_time) FROM candles
    UNION ALL
    SELECT 'articles', count(*), NULL, min(pub_date), max(pub_date) FROM articles
    UNION ALL
    SELECT 'daily_bars', count(*), count(DISTINCT symbol), min(trade_date), max(trade_date)
    FROM daily_bars
    UNION ALL
    SELECT 'enriched_news', count(*), NULL, min(pub_date_only), max(pub_date_only)
    FROM enriched_news
    UNION ALL
    SELECT
        'market_overview', count(*), count(DISTINCT symbol),
        min(last_update_date), max(last_update_date)
    FROM market_overview
    UNION ALL
    SELECT 'news_impact', count(*), count(DISTINCT symbol), min(analysis_date), max(analysis_date)
    FROM news_impact
) AS coverage (table_name, row_count, symbol_count, earliest, latest)
