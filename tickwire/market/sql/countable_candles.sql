-- The candles that are complete enough to count towards a bar.
SELECT *, open_time::DATE AS trade_date
FROM candles
WHERE symbol IS NOT NULL AND open_time IS NOT NULL AND volume IS NOT NULL
    AND open_price IS NOT NULL AND high_price IS NOT NULL
    AND low_price IS NOT NULL AND close_price IS NOT NULL
