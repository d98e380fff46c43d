-- The daily metrics of every column of the candles and the bars.
-- uses: daily_bars
WITH cells AS (
    SELECT 'candles' AS table_name, bucket_date, column_name, cell
    FROM (SELECT process_at::DATE AS bucket_date, COLUMNS(*)::VARCHAR FROM candles)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (bucket_date))))
    UNION ALL
    SELECT 'daily_bars', bucket_date, column_name, cell
    FROM (SELECT trade_date AS bucket_date, COLUMNS(*)::VARCHAR FROM daily_bars)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (bucket_date))))
),
typed AS (
    SELECT
        *,
        column_name IN ('candle_id', 'symbol', 'candle_interval') AS is_text,
        NOT is_text AND NOT regexp_matches(column_name, '_(at|dttm|time|date)$') AS is_number,
        if(is_text, length(cell), NULL) AS size,
        if(is_number, try_cast(cell AS DECIMAL(38, 8)), NULL) AS number
    FROM cells
),
wide AS (
    SELECT
        table_name,
        column_name,
        bucket_date,
        count(*) - count(cell) AS null_count,
        null_count / count(*) AS null_share,
        min(number)::DOUBLE AS min,
        max(number)::DOUBLE AS max,
        avg(number) AS mean,
        stddev_samp(number) AS stddev,
        if(is_number, count(*) FILTER (number = 0), NULL) AS zero_count,
        min(size) AS min_length,
        max(size) AS max_length,
        avg(size) AS mean_length,
        if(is_text, count(*) FILTER (size = 0), NULL) AS empty_count
    FROM typed
    GROUP BY table_name, column_name, bucket_date, is_text, is_number
)
SELECT [table_name, column_name, metric] AS series, *
FROM (
    UNPIVOT wide
    ON COLUMNS(* EXCLUDE (table_name, column_name, bucket_date))::DOUBLE
    INTO NAME metric VALUE metric_value
)
