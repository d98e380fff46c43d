-- The scored daily metrics of the candles' opening price and volume.
-- uses: all_columns_anomalies
SELECT * EXCLUDE (table_name)
FROM all_columns_anomalies
WHERE table_name = 'candles' AND column_name IN ('open_price', 'volume')
