-- Scored daily row counts per table.
-- uses: table_row_counts as metrics, scored_metrics
SELECT
    series AS table_name, bucket_date, metric_value AS row_count, history_mean, z_score, is_anomaly
FROM scored_metrics
