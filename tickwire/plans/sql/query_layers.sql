-- How much data backs each symbol's trend.
-- uses: daily_bars, market_overview, news_impact
SELECT
    symbol,
    trend_indicator,
    (SELECT count(*) FROM candles WHERE symbol = mart.symbol) AS candle_count,
    (SELECT count(*) FROM daily_bars WHERE symbol = mart.symbol) AS bar_count,
    (
        SELECT count(*)
        FROM news_impact
        WHERE symbol = mart.symbol AND sentiment_price_correlation = 'positive_correlation'
    ) AS agreeing_days
FROM market_overview AS mart
