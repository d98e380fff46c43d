-- The staged candles after the newly loaded envelopes have replaced or joined them.
-- uses: typed_candles
WITH arrivals AS (
    SELECT *
    FROM typed_candles
    WHERE coalesce(process_at > (SELECT max(process_at) FROM candles), true)
)
SELECT * FROM candles ANTI JOIN arrivals USING (candle_id)
UNION ALL
SELECT * FROM arrivals
