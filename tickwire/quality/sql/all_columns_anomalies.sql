-- The scored daily metrics of every column.
-- uses: column_profiles as metrics, scored_metrics
SELECT table_name, column_name, metric, bucket_date, metric_value, history_mean, z_score, is_anomaly
FROM scored_metrics
