-- Six features per symbol.
-- uses: market_overview, news_impact
SELECT
    symbol,
    current_price,
    volatility_7d,
    volume_24h AS total_volume,
    avg(sentiment_score) AS avg_sentiment_score,
    sum(news_count)::BIGINT AS total_news,
    avg(price_change_pct) AS avg_price_change_pct
FROM market_overview JOIN news_impact USING (symbol)
GROUP BY symbol, current_price, volatility_7d, volume_24h
