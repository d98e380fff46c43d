-- All 47 checks with their failures.
-- uses: daily_bars, enriched_news, market_overview, news_impact
WITH nulls AS (
    SELECT 'raw_candles' AS table_name, count(*) - count(COLUMNS(['id', 'process_at', 'data']))
    FROM raw_candles
    UNION ALL BY NAME
    SELECT 'raw_articles' AS table_name, count(*) - count(COLUMNS(['id', 'process_at', 'data']))
    FROM raw_articles
    UNION ALL BY NAME
    SELECT 'candles' AS table_name, count(*) - count(COLUMNS([
        'candle_id', 'symbol', 'candle_interval', 'open_time', 'close_time',
        'open_price', 'high_price', 'low_price', 'close_price', 'volume', 'process_at'
    ]))
    FROM candles
    UNION ALL BY NAME
    SELECT 'articles' AS table_name, count(*) - count(COLUMNS([
        'news_id', 'guid', 'source', 'title', 'link', 'pub_date', 'process_at'
    ]))
    FROM articles
    UNION ALL BY NAME
    SELECT 'daily_bars' AS table_name, count(*) - count(COLUMNS([
        'symbol', 'trade_date', 'daily_open', 'daily_close', 'daily_volume'
    ]))
    FROM daily_bars
    UNION ALL BY NAME
    SELECT 'enriched_news' AS table_name, count(*) - count(COLUMNS([
        'news_id', 'pub_date', 'sentiment'
    ]))
    FROM enriched_news
    UNION ALL BY NAME
    SELECT 'market_overview' AS table_name, count(*) - count(COLUMNS([
        'symbol', 'current_price', 'trend_indicator'
    ]))
    FROM market_overview
    UNION ALL BY NAME
    SELECT 'news_impact' AS table_name, count(*) - count(COLUMNS(['analysis_date']))
    FROM news_impact
),
repeats (table_name, column_name, ids) AS (
    SELECT 'raw_candles', 'id', histogram(id) FROM raw_candles
    UNION ALL SELECT 'raw_articles', 'id', histogram(id) FROM raw_articles
    UNION ALL SELECT 'candles', 'candle_id', histogram(candle_id) FROM candles
    UNION ALL SELECT 'articles', 'news_id', histogram(news_id) FROM articles
    UNION ALL SELECT 'enriched_news', 'news_id', histogram(news_id) FROM enriched_news
    UNION ALL SELECT 'market_overview', 'symbol', histogram(symbol) FROM market_overview
),
outcomes AS (
    SELECT table_name, column_name, 'not_null' AS check_name, failures
    FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE failures)
    UNION ALL
    SELECT
        table_name, column_name, 'unique', coalesce(len([n FOR n IN map_values(ids) IF n > 1]), 0)
    FROM repeats
    UNION ALL
    SELECT 'candles', 'candle_interval', 'accepted_values', count(DISTINCT candle_interval)
    FROM candles
    WHERE candle_interval NOT IN ('1m', '5m', '15m', '1h', '4h', '1d')
    UNION ALL
    SELECT 'enriched_news', 'sentiment', 'accepted_values', count(DISTINCT sentiment)
    FROM enriched_news
    WHERE sentiment NOT IN ('positive', 'negative', 'neutral')
    UNION ALL
    SELECT 'market_overview', 'trend_indicator', 'accepted_values', count(DISTINCT trend_indicator)
    FROM market_overview
    WHERE trend_indicator NOT IN ('uptrend', 'downtrend', 'sideways')
    UNION ALL
    SELECT
        'news_impact', 'sentiment_price_correlation', 'accepted_values',
        count(DISTINCT sentiment_price_correlation)
    FROM news_impact
    WHERE sentiment_price_correlation
        NOT IN ('positive_correlation', 'negative_correlation', 'no_correlation')
    UNION ALL
    SELECT 'daily_bars', 'symbol', 'relationship', count(symbol)
    FROM daily_bars ANTI JOIN candles USING (symbol)
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM outcomes
