-- The incoming symbols that no staged candle has.
-- uses: envelope_series
SELECT table_name, symbol, count(*) AS row_count
FROM (
    SELECT 'candle_payloads' AS table_name, upper(symbol) AS symbol FROM candle_payloads
    UNION ALL
    SELECT 'candle_docs', symbol FROM candle_docs
    UNION ALL
    SELECT table_name, series FROM envelope_series WHERE table_name = 'raw_candles'
) AS incoming
ANTI JOIN candles USING (symbol)
WHERE symbol IS NOT NULL
GROUP BY table_name, symbol
