-- The news mart with each symbol's state beside it.
-- uses: news_impact, market_overview
SELECT news_impact.*, current_price, volatility_7d, trend_indicator
FROM news_impact LEFT JOIN market_overview USING (symbol)
