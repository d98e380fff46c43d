-- Both averages, worked out candle by candle.
WITH RECURSIVE closes AS (
    SELECT
        symbol,
        candle_interval,
        open_time,
        first(close_price ORDER BY candle_id) AS close_price,
        row_number() OVER (PARTITION BY symbol, candle_interval ORDER BY open_time) AS place
    FROM candles
    WHERE symbol IS NOT NULL AND candle_interval IS NOT NULL
        AND open_time IS NOT NULL AND close_price IS NOT NULL
    GROUP BY symbol, candle_interval, open_time
),
averages AS (
    SELECT *, close_price::DOUBLE AS ema_7, close_price::DOUBLE AS ema_30
    FROM closes
    WHERE place = 1
    UNION ALL
    SELECT
        closes.*,
        2 / 8 * closes.close_price + (1 - 2 / 8) * ema_7,
        2 / 31 * closes.close_price + (1 - 2 / 31) * ema_30
    FROM averages
    JOIN closes ON closes.symbol = averages.symbol
        AND closes.candle_interval = averages.candle_interval
        AND closes.place = averages.place + 1
)
SELECT * EXCLUDE (place) FROM averages
