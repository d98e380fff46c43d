-- The candles that are stored under several ids.
WITH copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, candle_interval, open_time ORDER BY process_at, candle_id
    ) AS place
    FROM candles
    WHERE symbol IS NOT NULL AND candle_interval IS NOT NULL AND open_time IS NOT NULL
)
SELECT
    symbol,
    candle_interval,
    open_time,
    count(*) AS copies,
    count(DISTINCT [open_price, high_price, low_price, close_price, volume]) AS versions,
    min(candle_id) FILTER (place = 1) AS first_candle_id,
    coalesce(sum(volume) FILTER (place > 1), 0)::DECIMAL(30, 8) AS extra_volume
FROM copies
GROUP BY symbol, candle_interval, open_time
HAVING count(*) > 1
