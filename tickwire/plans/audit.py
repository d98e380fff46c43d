"""Warehouse audits for stale sources, failing rows, unprocessed records and late-arriving data."""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.ingest.kinds import CANDLES, RECORD_TYPES, RecordType
from tickwire.market.bars import late_candles, get_lookback_start
from tickwire.plans.screening import usable_rows
from tickwire.quality import audits, checks
from tickwire.quality.suite import CHECKS, ID_COLUMNS
from tickwire.session import map_concurrently
from tickwire.sources.table import Table
from tickwire.sources.warehouse import Warehouse


class AuditResult(NamedTuple):
    """Finding count and status (``pass``, ``warn`` or ``error``) for one audit of a record type."""

    kind: str
    audit: str
    findings: int
    status: str


def run_audits(
    warehouse: Warehouse, run_time: datetime, report_path: str
) -> list[AuditResult]:
    """Run every audit and write its findings to the table ``report_path/KIND_AUDIT``.

    The freshness audit reports the overall status of the raw table, regardless of how many series
    are stale. Failing rows are errors; all other findings are warnings. Warehouse tables are not
    modified.
    """

    def run_audit(job: tuple[RecordType, str]) -> AuditResult:
        kind, name = job
        findings = AUDITS[name](warehouse, kind, run_time)
        table = Table(
            warehouse.spark,
            f"{report_path}/{kind.name}_{name}",
            findings.schema.toNullable(),
        )
        if name == "freshness":
            status = F.when(F.col("series").isNull(), F.col("status"))
        else:
            status = F.lit("error" if name == "failing" else "warn")
        finding_count, audit_status = (
            table.replace(findings).agg(F.count("*"), F.max(status)).first()
        )
        return AuditResult(kind.name, name, finding_count, audit_status or "pass")

    jobs = [
        (kind, name)
        for kind in RECORD_TYPES
        for name in AUDITS
        if name != "late" or kind is CANDLES
    ]
    return map_concurrently(warehouse.spark, run_audit, jobs)


def any_error(results: Sequence[AuditResult]) -> bool:
    """Return True if any audit has status ``error``. Warnings are ignored."""
    return any(result.status == "error" for result in results)


def _find_stale_sources(
    warehouse: Warehouse, kind: RecordType, run_time: datetime
) -> DataFrame:
    return audits.source_freshness(warehouse.read(kind.raw), kind, run_time).filter(
        "status != 'pass'"
    )


def _find_failing_rows(
    warehouse: Warehouse, kind: RecordType, _: datetime
) -> DataFrame:
    unique_id_check = checks.Unique(kind.name, ID_COLUMNS[kind.name])
    return checks.failing_rows(
        usable_rows(warehouse, kind.name), CHECKS, unique_id_check
    )


def _find_unloaded_ids(
    warehouse: Warehouse, kind: RecordType, _: datetime
) -> DataFrame:
    return (
        _reconcile_ids(warehouse, kind)
        .filter("in_docs AND NOT in_raw")
        .select("id", "in_staged")
    )


def _find_unstaged_ids(
    warehouse: Warehouse, kind: RecordType, _: datetime
) -> DataFrame:
    return (
        _reconcile_ids(warehouse, kind).filter("is_stranded").select("id", "process_at")
    )


def _find_late_candles(
    warehouse: Warehouse, kind: RecordType, _: datetime
) -> DataFrame:
    """Return candles loaded since the last bar update that the next incremental run will miss."""
    bars = warehouse.table("daily_bars")
    new_candles = warehouse.table(kind.name).since(
        "process_at", bars.highest("processed_dttm")
    )
    lookback_start = get_lookback_start(bars.highest("trade_date"))
    return late_candles(usable_rows(warehouse, kind.name, new_candles), lookback_start)


def _reconcile_ids(warehouse: Warehouse, kind: RecordType) -> DataFrame:
    layers = map(warehouse.read, (kind.documents, kind.raw, kind.name))
    return audits.trace_ids_across_layers(*layers, ID_COLUMNS[kind.name])


AUDITS: dict[str, Callable[[Warehouse, RecordType, datetime], DataFrame]] = {
    "freshness": _find_stale_sources,
    "failing": _find_failing_rows,
    "unloaded": _find_unloaded_ids,
    "stranded": _find_unstaged_ids,
    "late": _find_late_candles,
}
