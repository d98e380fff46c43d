-- Coarser candles, each from the one interval that covers most of its bucket.
-- uses: distinct_countable_candles, interval_lengths
SELECT
    symbol,
    target.candle_interval AS target_interval,
    time_bucket(to_minutes(target.minutes), open_time) AS bucket_start,
    source.candle_interval AS source_interval,
    first(open_price ORDER BY open_time) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    last(close_price ORDER BY open_time) AS close_price,
    sum(volume)::DECIMAL(30, 8) AS volume,
    count(*) * source.minutes >= target.minutes AS is_complete
FROM distinct_countable_candles
JOIN interval_lengths AS source USING (candle_interval)
JOIN interval_lengths AS target ON target.minutes >= greatest(source.minutes, 60)
GROUP BY symbol, target_interval, target.minutes, bucket_start, source_interval, source.minutes
QUALIFY row_number() OVER (
    PARTITION BY symbol, target_interval, bucket_start
    ORDER BY count(*) * source.minutes DESC, source.minutes
) = 1
