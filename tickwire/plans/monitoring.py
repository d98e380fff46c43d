"""Run the configured data quality checks and anomaly monitors, and persist their results."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire import schemas
from tickwire.functions.times import literal
from tickwire.operators.frames import from_values
from tickwire.plans.models import filter_loaded_before
from tickwire.quality import history
from tickwire.quality.anomalies import Monitor, run_monitors
from tickwire.quality.checks import run_checks
from tickwire.quality.suite import CHECKS, MONITORS
from tickwire.sources.warehouse import DATA_LAYERS, LAYER_BY_TABLE, Warehouse

logger = logging.getLogger(__name__)

# Exceptions raised by a failed read, Spark job or write.
JOB_ERRORS = (PySparkException, Py4JJavaError, OSError)

# The (table, column, check name) that identifies a monitor's results.
CheckKey = tuple[str, str | None, str]

# The date comes first so that merging a run's metrics and alerts can skip files for other dates.
_METRIC_KEY = ("bucket_date", "metric_id")


class CheckOutcome(NamedTuple):
    """Result of a single check or monitor. ``failures`` is None if it could not run."""

    table_name: str
    column_name: str | None
    check_name: str
    severity: str
    status: str
    failures: int | None


def any_failed(outcomes: Sequence[CheckOutcome]) -> bool:
    """Return True if any check failed. Warnings are ignored."""
    return any(outcome.status == "fail" for outcome in outcomes)


def check_layers(
    tables: Mapping[str, DataFrame], layers: Sequence[str] = DATA_LAYERS
) -> list[CheckOutcome]:
    """Run the checks for the given layers and return one outcome per check."""
    checks = [check for check in CHECKS if LAYER_BY_TABLE[check.table] in layers]
    return sorted(CheckOutcome(*row) for row in run_checks(tables, checks).collect())


def record_outcomes(
    warehouse: Warehouse, outcomes: Sequence[CheckOutcome], run_time: datetime
) -> DataFrame:
    """Upsert outcomes into the check history and return them. A rerun replaces its own results."""
    outcomes_df = from_values(warehouse.spark, outcomes, schemas.CHECK_OUTCOMES).hint(
        "rebalance"
    )
    results = history.to_check_results(outcomes_df, run_time)
    return warehouse.table("check_results").delete_insert(
        results, ["run_id", "result_id"]
    )


def record_metrics(
    warehouse: Warehouse, scored_metrics: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert scored metrics into the history by series and date, and return the written rows."""
    records = history.to_metric_records(scored_metrics, run_time)
    return warehouse.table("metric_history").delete_insert(records, _METRIC_KEY)


def raise_alerts(
    warehouse: Warehouse, metrics: DataFrame, run_time: datetime
) -> DataFrame:
    """Insert an alert for each anomaly without one, regardless of date; return this run's alerts.

    The alerts table is append-only, and a rerun returns the same alerts.
    """
    alerts = warehouse.table("alerts")
    anomalies = metrics.filter("is_anomaly").withColumnsRenamed(
        {"detected_at": "raised_at", "metric_value": "observed"}
    )
    alerts.append(alerts.unseen(anomalies, _METRIC_KEY))
    return alerts.read().filter(F.col("raised_at") == literal(run_time))


def monitor_layers(
    warehouse: Warehouse,
    layers: Sequence[str],
    run_time: datetime,
    full: bool = False,
    loaded_before: datetime | None = None,
) -> list[CheckOutcome]:
    """Run the monitors for the given layers. Those that raise new alerts log and report a warning.

    A monitor that cannot run reports an ``error`` outcome instead of raising. ``loaded_before``
    excludes staged rows loaded at or after that time, to replay a historical run.

    A refresh never adds rows to a past load date. Unless ``full`` is set, monitors bucketed by load
    date therefore recompute only from their latest stored date and reuse the history before it.
    """
    monitors = {
        (m.table, m.column, m.name): m
        for m in MONITORS
        if LAYER_BY_TABLE[m.table] in layers
    }
    if not monitors:
        return []
    try:
        scored_metrics = _compute_monitor_metrics(
            warehouse, monitors, full, loaded_before
        )
        metrics = record_metrics(warehouse, scored_metrics, run_time)
        alert_counts = _log_alerts(raise_alerts(warehouse, metrics, run_time))
    except JOB_ERRORS:
        logger.exception("the monitors of %s could not run", ", ".join(layers))
        return [CheckOutcome(*key, "warn", "error", None) for key in monitors]
    return [
        CheckOutcome(
            *key,
            "warn",
            "warn" if key in alert_counts else "pass",
            alert_counts.get(key, 0)
        )
        for key in monitors
    ]


def write_quality_report(
    warehouse: Warehouse, until: datetime, days_back: int = 1
) -> DataFrame:
    """Overwrite and return the quality report for the ``days_back`` days before ``until``."""
    results = warehouse.table("check_results").since(
        "detected_at", until - timedelta(days_back)
    )
    report = history.quality_report(results, until, days_back)
    return warehouse.table("quality_report").replace(report)


def _compute_monitor_metrics(
    warehouse: Warehouse,
    monitors: Mapping[CheckKey, Monitor],
    full: bool,
    cutoff: datetime | None,
) -> DataFrame:
    metric_history = warehouse.read("metric_history")
    max_dates = metric_history.groupBy(_monitor_key()).agg(
        F.max("bucket_date").cast(schemas.TIMESTAMP)
    )
    watermarks = (
        {} if full else {tuple(key): max_date for key, max_date in max_dates.collect()}
    )
    monitor_inputs, is_finalized = {}, F.lit(False)
    for key, monitor in monitors.items():
        start = watermarks.get(key) if monitor.day == "process_at" else None
        df = warehouse.table(monitor.table).since(monitor.day, start)
        monitor_inputs[monitor] = (
            filter_loaded_before(df, cutoff)
            if LAYER_BY_TABLE[monitor.table] == "stg"
            else df
        )
        if start:
            is_before_start = F.col("bucket_date") < literal(start).cast("date")
            is_finalized |= (_monitor_key() == F.lit(list(key))) & is_before_start
    return run_monitors(monitor_inputs, metric_history.filter(is_finalized))


def _monitor_key() -> Column:
    """Return the key of a metric's monitor. The column name is set only for column monitors."""
    monitored_column = F.when(
        F.col("check_name") == "column_anomalies", F.col("column_name")
    )
    return F.array("table_name", monitored_column, "check_name")


def _log_alerts(alerts: DataFrame) -> dict[CheckKey, int]:
    """Log one warning for each monitor with alerts and return the alert count per monitor."""
    aggs = F.count("*"), F.min("bucket_date"), F.max("bucket_date")
    counts = {}
    for key, count, min_date, max_date in (
        alerts.groupBy(_monitor_key()).agg(*aggs).collect()
    ):
        monitor_name = " ".join(filter(None, key))
        logger.warning(
            "%s: %d new anomalies from %s to %s",
            monitor_name,
            count,
            min_date,
            max_date,
        )
        counts[tuple(key)] = count
    return counts
