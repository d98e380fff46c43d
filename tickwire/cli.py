"""Command-line interface for scheduled jobs. Commands exit with status 1 if a check fails."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickwire.functions.times import to_naive_utc
from tickwire.ingest.feeds import MAX_ENTRIES_PER_POLL
from tickwire.ingest.kinds import (
    ARTICLES,
    CANDLES,
    RECORD_TYPES,
    RecordType,
    build_article_record_type,
)
from tickwire.plans import monitoring
from tickwire.plans.analysis import write_analysis
from tickwire.plans.audit import any_error, run_audits
from tickwire.plans.collect import collect
from tickwire.plans.cycle import run_cycle, run_news_pipeline
from tickwire.plans.load import (
    load_from_store,
    load_documents,
    load_export,
    upsert_documents,
)
from tickwire.plans.models import repair_daily_bars
from tickwire.plans.publish import publish
from tickwire.plans.refresh import (
    REFRESHED_LAYERS,
    RefreshOptions,
    TableStatus,
    refresh,
)
from tickwire.plans.screening import read_valid_tables, usable_rows
from tickwire.registry import QUERIES
from tickwire.schemas import INPUT_SCHEMAS
from tickwire.session import build_session
from tickwire.sources.catalog import run_sql
from tickwire.sources.database import Database
from tickwire.sources.snapshot import shallow_clone_tables, read_input
from tickwire.sources.warehouse import DATA_LAYERS, LAYER_BY_TABLE, Warehouse
from tickwire.streaming import ingestion, live, models
from tickwire.streaming.runner import StreamRunner

STREAMS = {
    "collect-candles": partial(ingestion.start_collecting, kind=CANDLES),
    "collect-articles": partial(ingestion.start_collecting, kind=ARTICLES),
    "load-candles": partial(ingestion.start_loading, kind=CANDLES),
    "load-articles": partial(ingestion.start_loading, kind=ARTICLES),
    "stage-candles": ingestion.start_staging_candles,
    "enriched-news": models.start_enriching_news,
    "daily-bars": models.start_daily_bars,
    "live-bars": live.start_live_bars,
    "market-overview": models.start_market_overview,
    "news-impact": models.start_news_impact,
}
ADOPTABLE_TABLES = [name for name in INPUT_SCHEMAS if name in LAYER_BY_TABLE]

# A command returns whether a check failed, or None if it runs no checks.
Command = Callable[[SparkSession, Namespace], bool | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args = _build_parser().parse_args(argv)
    return 1 if args.run(spark or build_session(), args) else 0


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize missing tables as shallow clones of a snapshot, without copying data."""
    shallow_clone_tables(Warehouse(spark, args.warehouse), args.snapshot, *args.tables)


def _collect(spark: SparkSession, args: Namespace) -> None:
    """Ingest new candles and articles from landing payloads into the document stores."""
    warehouse = Warehouse(spark, args.warehouse)
    for record_type, landing_path in _get_landing_locations(args).items():
        added_df = collect(
            warehouse,
            record_type,
            read_input(spark, record_type.payloads, landing_path),
        )
        print(f"{record_type.documents}: {added_df.count()} added")


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load new documents into the raw layer from exports or, by default, the document stores."""
    warehouse = Warehouse(spark, args.warehouse)
    export_paths = _get_locations(args)
    for record_type in export_paths or RECORD_TYPES:
        if export_paths and args.json:
            written_df = load_export(
                warehouse, record_type, export_paths[record_type], args.run_time
            )
        elif export_paths:
            write_fn = upsert_documents if args.upsert else load_documents
            documents_df = read_input(
                spark, record_type.documents, export_paths[record_type]
            )
            written_df = write_fn(
                documents_df, warehouse.table(record_type.raw), args.run_time
            )
        else:
            written_df = load_from_store(warehouse, record_type, args.run_time)
        print(f"{record_type.raw}: {written_df.count()} written")


def _refresh(spark: SparkSession, args: Namespace) -> bool:
    """Build and validate the staging, aggregate and mart layers."""
    return _report_statuses(
        refresh(
            Warehouse(spark, args.warehouse),
            args.run_time,
            _build_refresh_options(args),
        )
    )


def _cycle(spark: SparkSession, args: Namespace) -> bool:
    """Run collect, load and refresh in sequence, quarantining rows that fail checks."""
    warehouse = Warehouse(spark, args.warehouse)
    return _report_statuses(
        run_cycle(
            warehouse,
            _get_landing_locations(args),
            args.run_time,
            _build_refresh_options(args),
        )
    )


def _news(spark: SparkSession, args: Namespace) -> None:
    """Ingest feeds in any format, including malformed ones, and update the enriched news table."""
    warehouse = Warehouse(spark, args.warehouse)
    added_df = run_news_pipeline(
        warehouse, args.landing, args.run_time, args.entry_limit
    )
    print(f"{ARTICLES.documents}: {added_df.count()} added")


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Recompute bars and marts for candles loaded since a given time, including late arrivals."""
    bars_df = repair_daily_bars(
        Warehouse(spark, args.warehouse), args.loaded_since, args.run_time
    )
    print(f"daily_bars: {bars_df.count()} recomputed")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files. The tables must have no concurrent writers."""
    warehouse = Warehouse(spark, args.warehouse)
    for name in args.tables:
        warehouse.table(name).compact()


def _unlisted(spark: SparkSession, args: Namespace) -> None:
    """List unreferenced data files, which can be deleted while no job is running."""
    warehouse = Warehouse(spark, args.warehouse)
    _print_rows(
        [path]
        for name in args.tables
        for path in warehouse.table(name).unlisted_files()
    )


def _check(spark: SparkSession, args: Namespace) -> bool:
    """Run the data quality checks and append their results to the history."""
    warehouse = Warehouse(spark, args.warehouse)
    results = monitoring.check_layers(read_valid_tables(warehouse), args.layers)
    monitoring.record_outcomes(warehouse, results, args.run_time)
    _print_rows(results)
    return monitoring.any_failed(results)


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Run the monitors and raise an alert for each new anomaly."""
    warehouse = Warehouse(spark, args.warehouse)
    results = monitoring.monitor_layers(warehouse, DATA_LAYERS, args.run_time)
    monitoring.record_outcomes(warehouse, results, args.run_time)
    _print_rows(results)


def _audit(spark: SparkSession, args: Namespace) -> bool:
    """Audit source freshness, failing rows, backlog between layers and late-arriving candles."""
    results = run_audits(Warehouse(spark, args.warehouse), args.run_time, args.report)
    _print_rows(results)
    return any_error(results)


def _quality_report(spark: SparkSession, args: Namespace) -> None:
    """Write and display a report of recent data quality runs."""
    warehouse = Warehouse(spark, args.warehouse)
    _write_or_show(
        monitoring.write_quality_report(warehouse, args.run_time, args.days), args
    )


def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Write the source table for each chart and summary."""
    analysis_tables = write_analysis(
        read_valid_tables(Warehouse(spark, args.warehouse)), args.output
    )
    _print_rows((name, df.count()) for name, df in sorted(analysis_tables.items()))


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against tables such as stg.candles and dm.market_overview."""
    _write_or_show(
        run_sql(Warehouse(spark, args.warehouse), args.statement, usable_rows), args
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the bar and mart tables in a relational database."""
    options = json.loads(args.options.read_text()) if args.options else {}
    publish(
        read_valid_tables(Warehouse(spark, args.warehouse)),
        Database(spark, args.url, options),
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming query on a landing directory."""
    runner = StreamRunner(Warehouse(spark, args.warehouse), args.every, args.max_files)
    options = (
        {"kind": _get_article_record_type(args)}
        if args.stream == "collect-articles"
        else {}
    )
    STREAMS[args.stream](runner, *args.landing, **options).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a snapshot."""
    _write_or_show(QUERIES[args.query](spark, args.snapshot), args)


def _get_locations(args: Namespace) -> dict[RecordType, str]:
    return {
        record_type: location
        for record_type in RECORD_TYPES
        if (location := getattr(args, record_type.name))
    }


def _get_landing_locations(args: Namespace) -> dict[RecordType, str]:
    configured_types = {CANDLES: CANDLES, ARTICLES: _get_article_record_type(args)}
    return {
        configured_types[record_type]: location
        for record_type, location in _get_locations(args).items()
    }


def _get_article_record_type(args: Namespace) -> RecordType:
    return build_article_record_type(args.any_feed, args.entry_limit)


def _build_refresh_options(args: Namespace) -> RefreshOptions:
    return RefreshOptions(args.layers, args.full, args.quarantine, not args.no_monitors)


def _report_statuses(statuses: Sequence[TableStatus]) -> bool:
    _print_rows(statuses)
    return any(table.status == "failed" for table in statuses)


def _print_rows(rows: Iterable[Sequence]) -> None:
    for row in rows:
        print(*row, sep="\t")


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=60)


def _parse_utc_time(text: str) -> datetime:
    return to_naive_utc(datetime.fromisoformat(text))


def _parse_entry_limit(text: str) -> int | None:
    return None if text == "none" else int(text)


def _build_parser() -> ArgumentParser:
    warehouse_args, time_args, input_args, refresh_args, output_args = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    feed_args = ArgumentParser(add_help=False)
    table_args = ArgumentParser(add_help=False)
    warehouse_args.add_argument("warehouse", help="the warehouse's folder")
    now = datetime.now(UTC).isoformat()
    time_args.add_argument(
        "--run-time", type=_parse_utc_time, default=now, help="ISO 8601; default: now"
    )
    for record_type in RECORD_TYPES:
        input_args.add_argument(
            f"--{record_type.name}", metavar="PATH", help="the files to take in"
        )
    feed_args.add_argument(
        "--any-feed", action="store_true", help="take Atom, RDF and broken feeds"
    )
    limit_kwargs = {
        "type": _parse_entry_limit,
        "metavar": "N",
        "help": "entries to take from a feed, or 'none'",
    }
    feed_args.add_argument(
        "--entry-limit", default=MAX_ENTRIES_PER_POLL, **limit_kwargs
    )
    table_args.add_argument(
        "--tables",
        nargs="+",
        choices=LAYER_BY_TABLE,
        default=LAYER_BY_TABLE,
        metavar="NAME",
    )
    refresh_args.add_argument(
        "--layers", nargs="+", choices=REFRESHED_LAYERS, default=REFRESHED_LAYERS
    )
    refresh_args.add_argument(
        "--full", action="store_true", help="rebuild from the raw layer alone"
    )
    refresh_args.add_argument(
        "--no-monitors", action="store_true", help="do not look for anomalies"
    )
    output_args.add_argument(
        "--output", metavar="PATH", help="write all rows to a new Parquet folder"
    )
    output_args.add_argument(
        "--show", type=int, default=60, metavar="N", help="else print this many"
    )

    parser = ArgumentParser(prog="tickwire", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    command = add_command("adopt", _adopt, warehouse_args)
    command.add_argument(
        "snapshot", help="a folder that holds one NAME.parquet per table"
    )
    command.add_argument(
        "--tables", nargs="+", choices=ADOPTABLE_TABLES, default=ADOPTABLE_TABLES
    )

    add_command("collect", _collect, warehouse_args, input_args, feed_args)

    load_modes = add_command(
        "load", _load, warehouse_args, time_args, input_args
    ).add_mutually_exclusive_group()
    load_modes.add_argument(
        "--upsert", action="store_true", help="let exports replace loaded ids"
    )
    load_modes.add_argument(
        "--json", action="store_true", help="exports are JSON lines, kept whole"
    )

    command = add_command("refresh", _refresh, warehouse_args, time_args, refresh_args)
    command.add_argument(
        "--quarantine", action="store_true", help="set failing rows aside"
    )

    add_command(
        "cycle", _cycle, warehouse_args, time_args, input_args, feed_args, refresh_args
    ).set_defaults(quarantine=True)

    command = add_command("news", _news, warehouse_args, time_args)
    command.add_argument(
        "landing", nargs="+", help="folders of feeds, told apart by their names"
    )
    command.add_argument("--entry-limit", **limit_kwargs)

    command = add_command("repair", _repair, warehouse_args, time_args)
    command.add_argument("loaded_since", type=_parse_utc_time, help="ISO 8601")

    add_command("compact", _compact, warehouse_args, table_args)
    add_command("unlisted", _unlisted, warehouse_args, table_args)

    command = add_command("check", _check, warehouse_args, time_args)
    command.add_argument(
        "--layers", nargs="+", choices=DATA_LAYERS, default=DATA_LAYERS
    )

    add_command("monitor", _monitor, warehouse_args, time_args)

    command = add_command("audit", _audit, warehouse_args, time_args)
    command.add_argument(
        "report", help="the folder that gets the rows behind each finding"
    )

    command = add_command(
        "quality-report", _quality_report, warehouse_args, time_args, output_args
    )
    command.add_argument(
        "--days", type=int, default=1, help="how many days to look back"
    )

    command = add_command("analyse", _analyse, warehouse_args)
    command.add_argument("output", help="the folder that gets one table per figure")

    command = add_command("sql", _sql, warehouse_args, output_args)
    command.add_argument("statement")

    command = add_command("publish", _publish, warehouse_args)
    command.add_argument("url", help="the database's JDBC address")
    command.add_argument(
        "--options", type=Path, help="a JSON file of JDBC options, such as user"
    )

    command = add_command("stream", _stream, warehouse_args, feed_args)
    command.add_argument("stream", choices=STREAMS)
    command.add_argument(
        "landing", nargs="+", help="for news-impact: candles, then articles"
    )
    command.add_argument(
        "--every", help="keep running, with a batch every '1 minute' or so"
    )
    command.add_argument(
        "--max-files", type=int, help="the most files that a batch takes"
    )

    command = add_command("query", _query, output_args)
    command.add_argument("query", choices=sorted(QUERIES), metavar="NAME")
    command.add_argument(
        "snapshot", help="a folder that holds one NAME.parquet per table"
    )
    return parser
