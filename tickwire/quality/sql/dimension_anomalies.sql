-- Scored daily article counts per feed and sentiment.
-- uses: feed_row_counts as metrics, scored_metrics
SELECT
    series[1] AS source, series[2] AS sentiment, bucket_date, metric_value AS row_count,
    history_mean, z_score, is_anomaly
FROM scored_metrics
