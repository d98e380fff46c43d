-- The first fetched sighting of each candle that is not stored yet, without the id that it gets.
-- uses: decode_candles
SELECT * EXCLUDE (payload_id, position, fetched_at), fetched_at AS created_at
FROM decode_candles ANTI JOIN candle_docs USING (symbol, candle_interval, open_time)
QUALIFY row_number() OVER (
    PARTITION BY symbol, candle_interval, open_time ORDER BY fetched_at, payload_id, position
) = 1
