-- The rows of four tables on each day from their first to their last.
-- uses: daily_bars, enriched_news
WITH dated (series, bucket_date) AS (
    SELECT 'candles', process_at::DATE FROM candles
    UNION ALL SELECT 'articles', process_at::DATE FROM articles
    UNION ALL SELECT 'daily_bars', trade_date FROM daily_bars
    UNION ALL SELECT 'enriched_news', pub_date_only FROM enriched_news
),
calendar AS (
    SELECT
        series,
        unnest(generate_series(min(bucket_date), max(bucket_date), INTERVAL 1 DAY))::DATE
            AS bucket_date
    FROM dated
    GROUP BY series
)
SELECT series, bucket_date, count(dated.series) AS metric_value
FROM calendar LEFT JOIN dated USING (series, bucket_date)
GROUP BY series, bucket_date
