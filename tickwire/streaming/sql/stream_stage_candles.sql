-- Each id's latest load; on a tie the row that was staged already.
-- uses: typed_candles
SELECT * EXCLUDE (is_new)
FROM (SELECT *, false AS is_new FROM candles UNION ALL SELECT *, true FROM typed_candles)
QUALIFY row_number() OVER (PARTITION BY candle_id ORDER BY process_at DESC, is_new) = 1
