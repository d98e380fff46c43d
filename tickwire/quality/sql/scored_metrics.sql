-- Each value of a table named metrics, scored against the 14 before it in its series.
SELECT
    *,
    avg(metric_value) OVER history AS history_mean,
    count(*) OVER history >= 7 AS is_long,
    min(metric_value) OVER history = max(metric_value) OVER history AS is_constant,
    CASE WHEN is_long AND NOT is_constant
        THEN (metric_value - history_mean) / stddev_samp(metric_value) OVER history
    END AS z_score,
    -- Rounding keeps a score of exactly 3 from passing for a hair more.
    is_long AND if(
        is_constant, metric_value <> min(metric_value) OVER history, round(abs(z_score), 12) > 3
    ) AS is_anomaly
FROM metrics
WINDOW history AS (
    PARTITION BY series ORDER BY bucket_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
)
