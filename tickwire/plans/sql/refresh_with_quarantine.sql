-- The marts built from the rows that the quarantine lets through.
-- uses: kept_candles as candles, kept_articles as articles, joined_marts
SELECT * FROM joined_marts
