"""History records for data quality runs and a summary report of recent results."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.functions.times import epoch_micros, literal
from tickwire.quality.anomalies import SERIES_KEY_COLUMNS
from tickwire.schemas import CHECK_KEY

# Maps each report column to the result status it counts.
STATUS_COLUMNS = {
    "passed": "pass",
    "warned": "warn",
    "failed": "fail",
    "errored": "error",
}


def to_check_results(outcomes_df: DataFrame, run_time: datetime) -> DataFrame:
    """Add run metadata and a deterministic ``result_id`` that is stable if the run is repeated."""
    detected_at = literal(run_time)
    return outcomes_df.withColumns(
        {
            "result_id": F.xxhash64(detected_at, *CHECK_KEY.names),
            "run_id": epoch_micros(detected_at),
            "detected_at": detected_at,
        }
    )


def to_metric_records(metrics_df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the run time and a ``metric_id`` hashed from the series key and date."""
    key_json = F.to_json(F.struct(*SERIES_KEY_COLUMNS, "bucket_date"))
    return metrics_df.withColumns(
        {"metric_id": F.md5(key_json), "detected_at": literal(run_time)}
    )


def quality_report(
    results_df: DataFrame, end_time: datetime, days_back: int = 1
) -> DataFrame:
    """Summarize each check's results and latest status in the ``days_back`` days before ``end_time``."""
    detected_at = F.col("detected_at")
    start_time = end_time - timedelta(days=days_back)
    return (
        results_df.filter(
            (detected_at >= literal(start_time)) & (detected_at < literal(end_time))
        )
        .select("result_id", "detected_at", *CHECK_KEY.names, "status", "failures")
        .distinct()
        .groupBy(*CHECK_KEY.names)
        .agg(
            F.count("*").alias("result_count"),
            *(
                F.count_if(F.col("status") == s).alias(name)
                for name, s in STATUS_COLUMNS.items()
            ),
            F.coalesce(F.sum("failures"), F.lit(0)).alias("total_failures"),
            F.max_by("status", F.struct("detected_at", "result_id")).alias(
                "last_status"
            ),
            F.max("detected_at").alias("last_detected_at"),
        )
    )
