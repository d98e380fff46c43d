"""End-to-end pipelines from landed payloads to the marts or the enriched news table."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tickwire.ingest.kinds import RecordType, build_article_record_type
from tickwire.plans.collect import collect
from tickwire.plans.load import load_from_store
from tickwire.plans.models import update_enriched_news
from tickwire.plans.refresh import RefreshOptions, TableStatus, refresh
from tickwire.plans.stage import stage
from tickwire.session import map_concurrently
from tickwire.sources.snapshot import read_input, read_landing_payloads
from tickwire.sources.warehouse import Warehouse


def run_cycle(
    warehouse: Warehouse,
    landing_paths: Mapping[RecordType, str],
    run_time: datetime,
    options: RefreshOptions | None = None,
) -> list[TableStatus]:
    """Ingest and load each record type from its landing path, then refresh the layers.

    Each step derives its pending work from table state alone, so an interrupted cycle can be
    resumed by rerunning it.
    """

    def ingest(kind: RecordType) -> None:
        collect(
            warehouse,
            kind,
            read_input(warehouse.spark, kind.payloads, landing_paths[kind]),
        )
        load_from_store(warehouse, kind, run_time)

    map_concurrently(warehouse.spark, ingest, landing_paths)
    return refresh(warehouse, run_time, options or RefreshOptions(quarantine=True))


def run_news_pipeline(
    warehouse: Warehouse,
    landing_paths: Sequence[str],
    run_time: datetime,
    entry_limit: int | None = None,
) -> DataFrame:
    """Ingest feeds in any format, even malformed ones, then load, stage and enrich the articles.

    Returns the newly inserted documents. As with ``run_cycle``, rerun to resume an interrupted run.
    """
    kind = build_article_record_type(any_feed=True, entry_limit=entry_limit)
    inserted = collect(
        warehouse,
        kind,
        read_landing_payloads(warehouse.spark, kind.payloads, landing_paths),
    )
    load_from_store(warehouse, kind, run_time)
    stage(warehouse, kind, run_time)
    update_enriched_news(warehouse, run_time)
    return inserted
