-- An empty staged table.
SELECT * FROM candles WHERE false
