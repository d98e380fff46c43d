"""End-to-end tests for the CLI, invoked as a scheduler would invoke it."""

from pathlib import Path

import pytest

from tests.support import rows
from tests.support.compare import collect_sorted_values
from tickwire.cli import main
from tickwire.schemas import TEXT, columns
from tickwire.sources.catalog import run_sql
from tickwire.sources.table import Table
from tickwire.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture(scope="module")
def built(spark, run, tmp_path_factory):
    """Build a warehouse by running collect, load and refresh on one candle response and one feed."""
    base_dir = tmp_path_factory.mktemp("cli")
    response = rows.candle_payload(
        1, [rows.make_candle_array(close="123456789012.12345678")]
    )
    responses_dir = rows.write_landing_file(
        base_dir / "responses", "candle_payloads", [response]
    )
    feeds_dir = rows.write_landing_file(
        base_dir / "feeds",
        "feed_payloads",
        [rows.feed_payload(1, rows.make_rss_feed(""))],
    )
    root = base_dir / "warehouse"
    assert (
        run("collect", root, "--candles", responses_dir, "--articles", feeds_dir) == 0
    )
    assert run("load", root, "--run-time", "2025-07-01T03:00:00+03:00") == 0
    assert run("refresh", root, "--no-monitors") == 0
    return Warehouse(spark, str(root))


def test_sql_resolves_table_names_in_every_layer(spark, run, built, tmp_path):
    statement = """
        SELECT process_at, current_price, (SELECT count(*) FROM ods.enriched_news) AS articles
        FROM raw.raw_candles JOIN stg.candles USING (process_at)
        JOIN dm.market_overview USING (symbol)
    """
    assert run("sql", built.root, statement, "--output", tmp_path / "answer") == 0
    (row,) = spark.read.parquet(str(tmp_path / "answer")).collect()
    assert [str(value) for value in row] == [
        "2025-07-01 00:00:00",
        "123456789012.12345678",
        "1",
    ]


def test_sql_on_new_warehouse_reads_empty_tables(run, warehouse, capsys):
    assert (
        run("sql", warehouse.root, "SELECT count(symbol) + 7 AS n FROM dm.news_impact")
        == 0
    )
    assert "|  7|" in capsys.readouterr().out


def test_sql_table_names_are_scoped_to_the_statement(spark, built, warehouse):
    statement = (
        "SELECT 'dm.news_impact' AS name, count(candles.symbol) AS n FROM stg.candles"
    )
    built_df = run_sql(built, statement)
    empty_warehouse_df = run_sql(warehouse, statement)
    assert [tuple(built_df.first()), empty_warehouse_df.first().n] == [
        ("dm.news_impact", 1),
        0,
    ]
    assert not spark.catalog.databaseExists("stg") and not spark.catalog.tableExists(
        "candles"
    )


def test_audit_fails_on_stale_source_without_modifying_warehouse(
    spark, run, built, tmp_path
):
    paths_before = sorted(Path(built.root).rglob("*"))
    assert run("audit", built.root, tmp_path, "--run-time", "2025-07-02T00:00:00") == 0
    assert run("audit", built.root, tmp_path, "--run-time", "2025-07-02T00:00:01") == 1
    report = Table(
        spark, f"{tmp_path}/candles_freshness", columns(series=TEXT, status=TEXT)
    )
    assert collect_sorted_values(report.read(), "series", "status") == [
        (None, "error"),
        ("AAA", "error"),
    ]
    assert sorted(Path(built.root).rglob("*")) == paths_before


def test_collect_supports_any_feed_and_entry_limit_options(run, warehouse, tmp_path):
    entries = "".join(f"<entry><id>{i}</id></entry>" for i in range(60))
    feeds_dir = rows.write_landing_file(
        tmp_path / "in", "feed_payloads", [rows.feed_payload(1, entries)]
    )
    options = ("--any-feed", "--entry-limit", "none")
    assert run("collect", warehouse.root, "--articles", feeds_dir, *options) == 0
    assert warehouse.read("article_docs").count() == 60


def test_analyse_overwrites_its_output_without_modifying_warehouse(
    run, built, tmp_path, capsys
):
    paths_before = sorted(Path(built.root).rglob("*"))
    outputs = []
    for _ in range(2):
        assert run("analyse", built.root, tmp_path) == 0
        outputs.append(capsys.readouterr().out.splitlines())
    assert outputs[0] == outputs[1]
    assert len(outputs[1]) == 20 and "symbol_summary\t1" in outputs[1]
    assert sorted(Path(built.root).rglob("*")) == paths_before


def test_exit_code_reflects_check_failures(run, warehouse, awkward, capsys):
    assert run("adopt", warehouse.root, awkward) == 0
    assert run("check", warehouse.root, "--layers", "raw") == 0
    assert run("check", warehouse.root) == 1
    assert run("refresh", warehouse.root, "--no-monitors") == 1
    assert run("cycle", warehouse.root, "--full", "--no-monitors") == 0
    assert run("check", warehouse.root) == 0
    capsys.readouterr()
    assert run("quality-report", warehouse.root) == 0
    assert "accepted_values" in capsys.readouterr().out


def test_load_replaces_existing_documents_only_with_upsert(run, warehouse, tmp_path):
    def load_and_check_title(title, *flags):
        document = {"seq_no": 1, "doc_id": "a", "title": title}
        export_dir = rows.write_landing_file(
            tmp_path / title, "article_docs", [document]
        )
        assert run("load", warehouse.root, "--articles", export_dir, *flags) == 0
        (data,) = collect_sorted_values(warehouse.read("raw_articles"), "data")
        return title in data

    assert [
        load_and_check_title("first"),
        load_and_check_title("ignored"),
        load_and_check_title("edited", "--upsert"),
    ] == [True, False, True]


def test_repair_backfills_late_data_and_compact_preserves_it(run, warehouse):
    for day in (30, 0):
        late_candle = rows.make_candle(rows.time_at(days=day), process_at=rows.NOW)
        warehouse.table("candles").append(
            rows.make_df(warehouse.spark, "candles", [late_candle])
        )
        assert run("repair", warehouse.root, rows.NOW) == 0
    assert run("compact", warehouse.root) == 0
    assert len(warehouse.read("candles").inputFiles()) == 1
    assert collect_sorted_values(warehouse.read("daily_bars"), "candles_count") == [
        1,
        1,
    ]


def test_streams_and_queries_run_by_name(run, warehouse, awkward, tmp_path, capsys):
    landing_dir = rows.write_landing_file(
        tmp_path / "in", "candles", [rows.make_candle()]
    )
    assert run("stream", warehouse.root, "daily-bars", landing_dir) == 0
    assert warehouse.read("daily_bars").count() == 1
    assert run("query", "agreement_summary", awkward) == 0
    assert "mostly_agrees" in capsys.readouterr().out
