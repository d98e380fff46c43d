-- The headline figures, one to a row.
-- uses: market_overview, enriched_news, daily_bars
SELECT
    'market' AS section,
    symbol AS subject,
    unnest(['current_price', 'volatility_7d', 'trend_indicator']) AS metric,
    unnest([current_price::DOUBLE, volatility_7d::DOUBLE, NULL]) AS number_value,
    unnest([NULL, NULL, trend_indicator]) AS text_value
FROM market_overview
UNION ALL
SELECT 'news', sentiment, 'article_count', count(*), NULL FROM enriched_news GROUP BY sentiment
UNION ALL
SELECT 'news', sentiment, 'share_pct', 100 * count(*) / sum(count(*)) OVER (), NULL
FROM enriched_news
GROUP BY sentiment
UNION ALL
SELECT 'trading', 'all', 'bar_count', count(*), NULL FROM daily_bars
UNION ALL
SELECT 'trading', 'all', 'first_date', NULL, min(trade_date)::VARCHAR FROM daily_bars
UNION ALL
SELECT 'trading', 'all', 'last_date', NULL, max(trade_date)::VARCHAR FROM daily_bars
