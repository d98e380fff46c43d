-- Symbols by falling volatility, with their risk bands.
-- uses: market_overview
SELECT
    symbol,
    volatility_7d,
    row_number() OVER (ORDER BY volatility_7d DESC NULLS LAST, symbol) AS position,
    CASE
        WHEN volatility_7d > 0.05 THEN 'high'
        WHEN volatility_7d > 0.03 THEN 'medium'
        ELSE 'low'
    END AS risk_band
FROM market_overview
