"""Checks, monitors and audits on a snapshot. History tables are written to a scratch warehouse."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.functions.json_values import get_top_level_string
from tickwire.functions.text import upper_case
from tickwire.ingest.kinds import RECORD_TYPES, RecordType
from tickwire.ingest.staging import get_declared_keys
from tickwire.operators.frames import union_with_label, ensure_min_partitions
from tickwire.plans import models, monitoring
from tickwire.plans.derived import bars_of, build_layers, news_of
from tickwire.quality import audits, checks, sketches
from tickwire.quality.anomalies import ROW_COUNT, run_monitors
from tickwire.quality.drift import detect_schema_drift
from tickwire.quality.suite import CHECKS, ID_COLUMNS, MONITORS
from tickwire.schemas import CHECK_KEY, INPUT_SCHEMAS
from tickwire.sources.snapshot import (
    EARLIER_RUN_TIME,
    SNAPSHOT_TIME,
    read_table,
    create_scratch_warehouse,
)
from tickwire.sources.warehouse import DATA_LAYERS, LAYERS

# Columns whose distinct counts are monitored.
KEY_COLUMNS = {
    "candles": ("candle_id", "symbol", "open_time", "close_price"),
    "articles": ("news_id", "guid", "source", "title", "link"),
}

_ANOMALY_SCORE_COLUMNS = ("history_mean", "z_score", "is_anomaly")


def check_suite(
    spark: SparkSession,
    snapshot: str,
    layers: Sequence[str] = DATA_LAYERS,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Run the checks for the given layers, record the outcomes in the history, and return them."""
    outcomes_df = monitoring.check_layers(build_layers(spark, snapshot, layers), layers)
    results_df = monitoring.record_outcomes(
        create_scratch_warehouse(spark, snapshot), outcomes_df, run_time
    )
    return results_df.select(*CHECK_KEY.names, "failures", "status")


def quality_report(
    spark: SparkSession, snapshot: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write and return the report on the last day of quality runs."""
    return monitoring.write_quality_report(
        create_scratch_warehouse(spark, snapshot, "check_results"), run_time
    )


def failing_rows(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the staged records that fail each check, so that they can be repaired."""

    def count_failures(table: str) -> DataFrame:
        id_check = checks.Unique(table, ID_COLUMNS[table])
        return checks.failing_rows(read_table(spark, snapshot, table), CHECKS, id_check)

    return union_with_label(
        "table_name", {table: count_failures(table) for table in LAYERS["stg"]}
    )


def implausible_candles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find staged candles with inconsistent values, such as a high below the low."""
    return audits.implausible_candles(read_table(spark, snapshot, "candles"))


def orphan_symbols(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find symbols in the upstream tables that are missing from the staged candles."""
    symbol_columns = {
        "candle_payloads": upper_case(F.col("symbol")),
        "candle_docs": F.col("symbol"),
        "raw_candles": get_top_level_string(F.col("data"), "symbol"),
    }
    upstream_dfs = {
        table: read_table(spark, snapshot, table).select(symbol.alias("symbol"))
        for table, symbol in symbol_columns.items()
    }
    candles_df = read_table(spark, snapshot, "candles")
    return checks.find_orphans(
        union_with_label("table_name", upstream_dfs), candles_df, "symbol"
    )


def source_freshness(
    spark: SparkSession, snapshot: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report the freshness of each raw table, overall and per symbol or feed."""
    freshness_dfs = {
        kind.raw: audits.source_freshness(
            read_table(spark, snapshot, kind.raw), kind, now
        )
        for kind in RECORD_TYPES
    }
    return union_with_label("table_name", freshness_dfs)


def layer_backlog(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count IDs by the layers that contain them, and those incremental staging will never load."""

    def count_backlog(kind: RecordType) -> DataFrame:
        table_names = (kind.documents, kind.raw, kind.name)
        layer_dfs = (read_table(spark, snapshot, name) for name in table_names)
        return audits.layer_backlog(*layer_dfs, ID_COLUMNS[kind.name])

    return union_with_label(
        "kind", {kind.name: count_backlog(kind) for kind in RECORD_TYPES}
    )


def raw_schema_drift(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the keys and JSON types in the raw tables, with their first and last load times."""

    def detect_drift(kind: RecordType) -> DataFrame:
        envelopes_df = ensure_min_partitions(read_table(spark, snapshot, kind.raw))
        return detect_schema_drift(
            envelopes_df, get_declared_keys(INPUT_SCHEMAS[kind.name])
        )

    return union_with_label(
        "table_name", {kind.raw: detect_drift(kind) for kind in RECORD_TYPES}
    )


def anomaly_alerts(
    spark: SparkSession,
    snapshot: str,
    earlier_run: datetime = EARLIER_RUN_TIME,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Return the alerts from an earlier monitoring run and the current one, one per anomaly."""
    warehouse = create_scratch_warehouse(spark, snapshot, *LAYERS["stg"])
    for run_at, cutoff in ((earlier_run, earlier_run), (run_time, None)):
        staged_dfs = (
            models.filter_loaded_before(warehouse.read(name), cutoff)
            for name in LAYERS["stg"]
        )
        models.rebuild_aggregates(warehouse, *staged_dfs, run_at)
        monitoring.monitor_layers(warehouse, DATA_LAYERS, run_at, loaded_before=cutoff)
    sentiment = F.coalesce(F.get("dimensions", 1), F.lit("all"))
    return warehouse.read("alerts").select(
        "check_name",
        "table_name",
        "column_name",
        F.nullif("metric", F.lit(ROW_COUNT)).alias("metric"),
        F.get("dimensions", 0).alias("source"),
        F.when(F.array_size("dimensions") > 0, sentiment).alias("sentiment"),
        "bucket_date",
        "observed",
        "history_mean",
        "raised_at",
    )


def volume_anomalies(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return daily row counts for each staged and aggregate table, flagging anomalies."""
    row_count = F.col("metric_value").cast("long").alias("row_count")
    metrics_df = _run_and_record_monitors(spark, snapshot, "volume_anomalies")
    return metrics_df.select(
        "table_name", "bucket_date", row_count, *_ANOMALY_SCORE_COLUMNS
    )


def dimension_anomalies(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count articles per load day by feed and by feed and sentiment, flagging anomalies."""
    return _run_and_record_monitors(spark, snapshot, "dimension_anomalies").select(
        F.get("dimensions", 0).alias("source"),
        F.coalesce(F.get("dimensions", 1), F.lit("all")).alias("sentiment"),
        "bucket_date",
        F.col("metric_value").cast("long").alias("row_count"),
        *_ANOMALY_SCORE_COLUMNS,
    )


def column_anomalies(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile candle open prices and volumes per load day, flagging anomalies."""
    metrics_df = _run_and_record_monitors(spark, snapshot, "column_anomalies")
    return metrics_df.select(
        "column_name", "metric", "bucket_date", "metric_value", *_ANOMALY_SCORE_COLUMNS
    )


def all_columns_anomalies(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile every column of the candles and daily bars per day, flagging anomalies."""
    return _run_and_record_monitors(spark, snapshot, "all_columns_anomalies").select(
        "table_name",
        "column_name",
        "metric",
        "bucket_date",
        "metric_value",
        *_ANOMALY_SCORE_COLUMNS,
    )


def approx_candle_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of candle price change and quote volume by interval."""
    return sketches.estimate_candle_quantiles(read_table(spark, snapshot, "candles"))


def approx_distinct_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate distinct counts of the key columns, per load month and overall."""
    profile_dfs = {
        table: sketches.estimate_distinct_counts(
            read_table(spark, snapshot, table), column_names
        )
        for table, column_names in KEY_COLUMNS.items()
    }
    return union_with_label("table_name", profile_dfs)


def _run_and_record_monitors(
    spark: SparkSession, snapshot: str, check_name: str
) -> DataFrame:
    """Run the monitors matching ``check_name`` and record their metrics in the history table."""
    derived_builders = {"daily_bars": bars_of, "enriched_news": news_of}

    def load_table(name: str) -> DataFrame:
        if name in derived_builders:
            return derived_builders[name](spark, snapshot)
        return read_table(spark, snapshot, name)

    scored_df = run_monitors(
        {m: load_table(m.table) for m in MONITORS if m.name == check_name}
    )
    return monitoring.record_metrics(
        create_scratch_warehouse(spark, snapshot), scored_df, SNAPSHOT_TIME
    )
