"""Refresh staging, aggregates and marts in order, validating each layer before the next."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickwire.ingest.kinds import RECORD_TYPES, RecordType
from tickwire.plans import models, monitoring
from tickwire.plans.monitoring import CheckOutcome
from tickwire.plans.screening import (
    clear_quarantine_filter,
    quarantine_invalid_rows,
    usable_rows,
)
from tickwire.plans.stage import restage, stage
from tickwire.session import map_concurrently, run_concurrently
from tickwire.sources.warehouse import LAYERS, Warehouse

logger = logging.getLogger(__name__)

REFRESHED_LAYERS = ("stg", "ods", "dm")


@dataclass(frozen=True)
class RefreshOptions:
    """Configuration for a refresh.

    layers: the layers to build. They are always built in dependency order.
    full: restage all raw envelopes and rebuild every table, overwriting existing data.
    quarantine: exclude and quarantine staged rows that would fail a check instead of stopping
        the run. The aggregates are then rebuilt in full.
    monitor: also run anomaly detection and write the quality report. Neither can fail the run.
    """

    layers: Sequence[str] = REFRESHED_LAYERS
    full: bool = False
    quarantine: bool = False
    monitor: bool = True

    def __post_init__(self) -> None:
        if unknown := set(self.layers) - set(REFRESHED_LAYERS):
            raise ValueError(
                f"cannot refresh {sorted(unknown)}; choose from {REFRESHED_LAYERS}"
            )


class TableStatus(NamedTuple):
    """Refresh result for one table. The counts are None if the table was ``skipped``."""

    table_name: str
    layer: str
    status: str = "skipped"
    row_count: int | None = None
    failed_checks: int | None = None


def refresh(
    warehouse: Warehouse, run_time: datetime, options: RefreshOptions | None = None
) -> list[TableStatus]:
    """Build and validate each layer, skipping downstream layers if a check fails."""
    return _RefreshRun(warehouse, run_time, options or RefreshOptions()).run()


class _RefreshRun:
    """State of a single refresh. ``kept`` maps staging tables to their non-quarantined rows."""

    def __init__(
        self, warehouse: Warehouse, run_time: datetime, options: RefreshOptions
    ) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.run_time = run_time
        self.options = options
        self.kept: dict[str, DataFrame] = {}

    def run(self) -> list[TableStatus]:
        builders = {
            "stg": self.build_staging,
            "ods": self.build_aggregates,
            "dm": self.build_marts,
        }
        built_layers: list[str] = []
        outcomes: list[CheckOutcome] = []
        for layer, build in builders.items():
            if layer in self.options.layers and not monitoring.any_failed(outcomes):
                build()
                built_layers.append(layer)
                tables = {name: self.read(name) for name in {"candles", *LAYERS[layer]}}
                outcomes += monitoring.check_layers(tables, [layer])
        statuses, _ = run_concurrently(
            self.spark,
            lambda: self.summarise(built_layers, outcomes),
            lambda: self.record(built_layers, outcomes),
        )
        return statuses

    def build_staging(self) -> None:
        def build_staging_table(kind: RecordType) -> None:
            (restage if self.options.full else stage)(
                self.warehouse, kind, self.run_time
            )
            if self.options.quarantine:
                self.kept[kind.name] = quarantine_invalid_rows(
                    self.warehouse, kind.name
                )
            elif self.options.full:
                clear_quarantine_filter(self.warehouse, kind.name)

        map_concurrently(self.spark, build_staging_table, RECORD_TYPES)

    def read(self, name: str) -> DataFrame:
        return (
            self.kept[name] if name in self.kept else usable_rows(self.warehouse, name)
        )

    def build_aggregates(self) -> None:
        if self.options.quarantine and not self.kept:
            self.kept = {
                name: quarantine_invalid_rows(self.warehouse, name)
                for name in LAYERS["stg"]
            }
        if self.options.full or self.options.quarantine:
            staged = self.read("candles"), self.read("articles")
            models.rebuild_aggregates(self.warehouse, *staged, self.run_time)
        else:
            updates = (models.update_daily_bars, models.update_enriched_news)
            map_concurrently(
                self.spark,
                lambda update: update(self.warehouse, self.run_time),
                updates,
            )

    def build_marts(self) -> None:
        models.rebuild_marts(self.warehouse, self.run_time)

    def summarise(
        self, built_layers: Sequence[str], outcomes: Sequence[CheckOutcome]
    ) -> list[TableStatus]:
        def resolve_status(status: TableStatus) -> TableStatus:
            if status.layer not in built_layers:
                return status
            name = status.table_name
            failed_checks = sum(
                o.table_name == name and o.status == "fail" for o in outcomes
            )
            row_count = self.warehouse.read(name).count()
            return TableStatus(
                name,
                status.layer,
                "failed" if failed_checks else "passed",
                row_count,
                failed_checks,
            )

        default_statuses = [
            TableStatus(name, layer)
            for layer in REFRESHED_LAYERS
            for name in LAYERS[layer]
        ]
        return map_concurrently(self.spark, resolve_status, default_statuses)

    def record(self, built_layers: Sequence[str], outcomes: list[CheckOutcome]) -> None:
        if not self.options.monitor:
            monitoring.record_outcomes(self.warehouse, outcomes, self.run_time)
            return
        full = self.options.full
        monitor_outcomes = monitoring.monitor_layers(
            self.warehouse, built_layers, self.run_time, full
        )
        monitoring.record_outcomes(
            self.warehouse, outcomes + monitor_outcomes, self.run_time
        )
        try:
            monitoring.write_quality_report(
                self.warehouse, self.run_time + timedelta.resolution
            )
        except monitoring.JOB_ERRORS:
            logger.exception("the quality report could not be written")
