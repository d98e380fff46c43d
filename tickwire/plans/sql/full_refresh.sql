-- A refresh that starts from empty staged tables.
-- uses: no_candles as candles, no_articles as articles, refresh_with_quarantine
SELECT * FROM refresh_with_quarantine
