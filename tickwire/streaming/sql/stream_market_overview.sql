-- The stream ends where the batch job does.
-- uses: market_overview
SELECT * FROM market_overview
