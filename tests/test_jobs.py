"""Test batch jobs on a small warehouse: quality gates, incremental loads, idempotency and recovery."""

from dataclasses import replace
from datetime import timedelta
from itertools import starmap

import pytest

from tests.support import rows
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    run_reference_sql,
    collect_sorted_values,
)
from tests.support.failures import stopping_before_commit
from tests.support.rows import (
    NOW,
    article_json,
    time_at,
    candle_json,
    envelope,
    make_df,
)
from tickwire.ingest.kinds import ARTICLES, CANDLES
from tickwire.plans.collect import append_documents, collect
from tickwire.plans.cycle import run_cycle, run_news_pipeline
from tickwire.plans.load import load_from_store, load_export, upsert_documents
from tickwire.plans.models import (
    repair_daily_bars,
    update_daily_bars,
    update_enriched_news,
)
from tickwire.plans.monitoring import any_failed, check_layers, monitor_layers
from tickwire.plans.refresh import RefreshOptions, refresh
from tickwire.plans.screening import read_valid_tables
from tickwire.plans.stage import stage
from tickwire.sources.snapshot import EARLIER_RUN_TIME, shallow_clone_tables, read_table
from tickwire.sources.warehouse import LAYER_BY_TABLE, Warehouse

LATER = NOW + timedelta(hours=6)
CUTOFF = "2025-06-01 03:00:00"
NO_MONITOR_OPTIONS = RefreshOptions(monitor=False)


def append_raw_envelopes(warehouse, table, *envelopes):
    target = warehouse.table(table)
    target.append(make_df(warehouse.spark, target.schema, envelopes))


def make_candle_payload_df(spark, payload_id, minutes, close="1"):
    arrays = [rows.make_candle_array(minute, close) for minute in minutes]
    return make_df(spark, "candle_payloads", [rows.candle_payload(payload_id, arrays)])


def test_overlapping_polls_deduplicate_candles_and_keep_first_version(spark, warehouse):
    collect(warehouse, CANDLES, make_candle_payload_df(spark, 1, range(100)))
    for _ in range(2):
        collect(
            warehouse,
            CANDLES,
            make_candle_payload_df(spark, 2, range(60, 160), close="2"),
        )

    stored = collect_sorted_values(warehouse.read("candle_docs"), "open_time", "close")
    assert stored == [
        (time_at(minutes=minute), 1 if minute < 100 else 2) for minute in range(160)
    ]
    assert collect_sorted_values(warehouse.read("candle_docs"), "seq_no") == list(
        range(1, 161)
    )
    log_df = warehouse.read("candle_payloads_log")
    assert collect_sorted_values(
        log_df, "payload_id", "fetched", "added", "skipped"
    ) == [
        (1, 100, 100, 0),
        (2, 100, 60, 40),
    ]


def test_record_key_controls_deduplication_across_symbols(spark, warehouse):
    collect(warehouse, CANDLES, make_candle_payload_df(spark, 1, [0]))
    second_df, third_df = (
        make_candle_payload_df(spark, payload_id, [0]).replace("aaa", "bbb")
        for payload_id in (2, 3)
    )
    time_keyed_type = replace(CANDLES, record_key=("candle_interval", "open_time"))
    assert collect(warehouse, time_keyed_type, second_df).count() == 0
    assert collect_sorted_values(collect(warehouse, CANDLES, third_df), "symbol") == [
        "BBB"
    ]


def test_collect_parses_only_unprocessed_payloads_and_recovers_from_failure(
    spark, warehouse
):
    parsed_ids = []

    def parse_spy(payloads_df):
        parsed_ids.append(collect_sorted_values(payloads_df, "payload_id"))
        return CANDLES.parse(payloads_df)

    record_type = replace(CANDLES, parse=parse_spy)
    initial_df = make_candle_payload_df(spark, 5, [0])
    collect(warehouse, record_type, initial_df)
    with_late_payload_df = initial_df.union(make_candle_payload_df(spark, 2, [0, 1]))
    for table in ("candle_docs", "candle_payloads_handled"):
        with stopping_before_commit(table), pytest.raises(OSError, match=table):
            collect(warehouse, record_type, with_late_payload_df)
    for _ in range(2):
        collect(warehouse, record_type, with_late_payload_df)
    assert parsed_ids == [[5], [2], [2], [2], []]
    assert collect_sorted_values(
        warehouse.read("candle_docs"), "seq_no", "payload_id"
    ) == [(1, 5), (2, 2)]
    log_df = warehouse.read("candle_payloads_log")
    assert collect_sorted_values(log_df, "payload_id", "added", "skipped") == [
        (2, 1, 1),
        (5, 1, 0),
    ]


def test_atom_and_malformed_feeds_are_enriched_exactly_once(
    warehouse, tmp_path, caplog
):
    # The malformed feed and the error page are synthetic test data.
    atom_feed = "<feed><entry><id>a</id><title>Tokens rally</title></entry></feed>"
    items = (
        "<guid>a</guid>",
        "<guid>b</guid><title>Crash & burn</title>",
        "<guid>c</guid>",
    )
    bodies_by_landing = {
        "one": [atom_feed, "<html>Back shortly</html>"],
        "two": [rows.make_rss_feed(*items)],
    }
    landing_paths = [
        rows.write_landing_file(
            tmp_path / name,
            "feed_payloads",
            starmap(rows.feed_payload, enumerate(bodies)),
        )
        for name, bodies in bodies_by_landing.items()
    ]
    with stopping_before_commit("articles"), pytest.raises(OSError):
        run_news_pipeline(warehouse, landing_paths, NOW, entry_limit=2)
    assert run_news_pipeline(warehouse, landing_paths, NOW, entry_limit=2).isEmpty()
    news = collect_sorted_values(warehouse.read("enriched_news"), "guid", "sentiment")
    assert news == [("a", "positive"), ("b", "negative")]
    log_df = warehouse.read("feed_payloads_log").drop("kind")
    assert collect_sorted_values(log_df, *log_df.columns) == [
        ("one", 0, "accepted", 1, 1, 0, 0, False),
        ("one", 1, "bad_body", 0, 0, 0, 0, False),
        ("two", 0, "accepted", 2, 1, 1, 1, True),
    ]
    assert collect_sorted_values(
        warehouse.read("rejected_feed_payloads"), "landing"
    ) == ["one"]
    assert (
        "1 payloads are malformed" in caplog.text
        and "1 records were cut" in caplog.text
    )


def test_json_export_load_preserves_documents_and_is_idempotent(warehouse, tmp_path):
    # The documents without a valid id are synthetic test data.
    invalid_docs = [
        '{"_id": ""}',
        '{"_id": 1.0}',
        '{"_id": {"x": 1}}',
        '{"x": {"_id": 1}}',
        "[]",
        "{",
    ]
    nested_doc = (
        '{"_id": "a", "extra": {"deep": [null, 0.10000000000000000001]}, "title": 7}'
    )
    numeric_id_doc = '{"_id": 123456789012345678901234567890}'
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "1.json").write_text(
        "\n".join([*invalid_docs, "", '{"_id": "old"}', '{"_id": "a"}'])
    )
    (export_dir / "2.json").write_text(
        "\n".join(['{"_id": "a", "draft": true}', nested_doc, numeric_id_doc, "{"])
    )
    append_raw_envelopes(warehouse, "raw_articles", envelope("{}", id="old"))
    with stopping_before_commit("raw_articles"), pytest.raises(OSError):
        load_export(warehouse, ARTICLES, str(export_dir), NOW)
    added_df = load_export(warehouse, ARTICLES, str(export_dir), NOW)
    assert collect_sorted_values(added_df, "id", "data") == [
        ("1234567890" * 3, numeric_id_doc),
        ("a", nested_doc),
    ]
    assert load_export(warehouse, ARTICLES, str(export_dir), LATER).isEmpty()
    assert collect_sorted_values(
        warehouse.read("rejected_article_docs"), "data"
    ) == sorted(invalid_docs)


def test_load_inserts_only_new_ids_and_skips_empty_commits(spark, warehouse):
    def append_articles(*ids):
        documents = (
            {"seq_no": seq_no, "doc_id": doc_id} for seq_no, doc_id in enumerate(ids)
        )
        append_documents(
            warehouse, ARTICLES, make_df(spark, "article_docs", documents), NOW
        )

    append_articles("a", None)
    assert load_from_store(warehouse, ARTICLES, NOW).count() == 2
    append_articles("a", None)
    assert load_from_store(warehouse, ARTICLES, LATER).count() == 1
    version = warehouse.table("raw_articles").version()
    assert load_from_store(warehouse, ARTICLES, LATER).count() == 0
    assert warehouse.table("raw_articles").version() == version


def test_staging_retry_preserves_rejected_envelopes(warehouse):
    for load_count in (1, 2):
        envelopes = (
            envelope(candle_json(open=price), time_at(days=load_count))
            for price in (1, "n/a")
        )
        append_raw_envelopes(warehouse, "raw_candles", *envelopes)
        with stopping_before_commit("rejected_raw_candles"), pytest.raises(OSError):
            stage(warehouse, CANDLES, NOW)
        stage(warehouse, CANDLES, NOW)
        assert warehouse.read("rejected_raw_candles").count() == load_count
        assert warehouse.read("candles").count() == load_count


def test_successful_refresh_records_all_check_results(warehouse):
    append_raw_envelopes(
        warehouse,
        "raw_candles",
        envelope(candle_json()),
        envelope(candle_json(open="n/a")),
    )
    append_raw_envelopes(warehouse, "raw_articles", envelope(article_json()))

    assert {table[2:] for table in refresh(warehouse, NOW)} == {("passed", 1, 0)}
    check_results_df = warehouse.read("check_results")
    assert collect_sorted_values(check_results_df, "severity", "status") == [
        *[("error", "pass")] * 39,
        *[("warn", "pass")] * 10,
    ]
    assert warehouse.read("quality_report").count() == 49
    assert collect_sorted_values(
        warehouse.read("rejected_raw_candles"), "field_name"
    ) == ["open"]
    assert collect_sorted_values(warehouse.read("news_impact"), "processed_dttm") == [
        NOW
    ]


def test_failed_check_skips_downstream_layers(warehouse):
    append_raw_envelopes(warehouse, "raw_candles", envelope(candle_json(interval="3m")))
    assert [
        (table.status, table.failed_checks) for table in refresh(warehouse, NOW)
    ] == [
        ("failed", 1),
        ("passed", 0),
        *[("skipped", None)] * 4,
    ]
    assert warehouse.table("daily_bars").version().number == 0


def test_anomaly_warns_without_failing_refresh(warehouse):
    load_days = [*range(10), *[10] * 5]
    append_raw_envelopes(
        warehouse,
        "raw_candles",
        *(envelope(candle_json(), time_at(days=day)) for day in load_days),
    )
    assert {table.status for table in refresh(warehouse, NOW)} == {"passed"}
    warnings_df = warehouse.read("check_results").filter("status = 'warn'")
    assert collect_sorted_values(
        warnings_df, "table_name", "check_name", "failures"
    ) == [
        (
            "candles",
            "all_columns_anomalies",
            5,
        ),  # Null counts of the five missing fields
        ("candles", "volume_anomalies", 1),
    ]


def test_volume_spike_warns_once_despite_outage_and_future_dated_article(
    warehouse, caplog
):
    def load_and_get_warnings(run_time, days):
        envelopes = (
            envelope(article_json(time_at(days=day)), run_time) for day in days
        )
        append_raw_envelopes(warehouse, "raw_articles", *envelopes)
        stage(warehouse, ARTICLES, run_time)
        update_enriched_news(warehouse, run_time)
        outcomes = monitor_layers(warehouse, ["ods"], run_time)
        return [
            (o.check_name, o.status, o.failures) for o in outcomes if o.status != "pass"
        ]

    assert load_and_get_warnings(NOW, [*range(0, 10, 2), 11]) == []
    assert load_and_get_warnings(LATER, [*[12] * 50, 13, 14, 15, 19]) == [
        ("volume_anomalies", "warn", 1)
    ]
    assert (
        "enriched_news volume_anomalies: 1 new anomalies from 2025-01-13" in caplog.text
    )
    assert load_and_get_warnings(LATER + timedelta(hours=6), [16]) == []
    assert collect_sorted_values(warehouse.read("alerts"), "observed", "raised_at") == [
        (50, LATER)
    ]


def test_quarantined_rows_are_excluded_from_subsequent_jobs(warehouse):
    def read_column(table="daily_bars", column="candles_count"):
        return collect_sorted_values(warehouse.read(table), column)

    candles = [candle_json(), candle_json(interval="3m"), candle_json(time_at(days=9))]
    append_raw_envelopes(warehouse, "raw_candles", *map(envelope, candles))
    append_raw_envelopes(warehouse, "raw_articles", envelope(article_json(title=None)))
    refresh(warehouse, NOW, RefreshOptions(quarantine=True, monitor=False))
    repair_daily_bars(warehouse, rows.START, NOW)
    assert read_column() == [1, 1]
    assert not any_failed(check_layers(read_valid_tables(warehouse)))

    append_raw_envelopes(
        warehouse, "raw_candles", envelope(candle_json(close=50), LATER)
    )
    assert {
        table.status for table in refresh(warehouse, LATER, NO_MONITOR_OPTIONS)
    } == {"passed"}
    assert read_column() == [1, 1] and read_column("enriched_news", "news_id") == []
    repair_daily_bars(warehouse, LATER, LATER)
    assert read_column() == [1, 2] and read_column("market_overview", "ma_7d") == [
        (50 + 110) / 2
    ]

    append_raw_envelopes(
        warehouse,
        "raw_candles",
        envelope(candle_json(interval="30m"), time_at(days=300)),
    )
    assert refresh(warehouse, LATER, NO_MONITOR_OPTIONS)[0].status == "failed"


def test_incremental_monitoring_matches_full_recomputation(spark, warehouse, awkward):
    outcomes = []
    for is_before_cutoff in (True, False):
        for name in ("candles", "articles"):
            source_df = read_table(spark, awkward, name)
            warehouse.table(name).append(
                source_df.filter((source_df.process_at < CUTOFF) == is_before_cutoff)
            )
        outcomes += monitor_layers(warehouse, ["stg"], NOW)
    incremental_metrics = collect_dicts(warehouse.read("metric_history"))
    outcomes += monitor_layers(warehouse, ["stg"], NOW, full=True)
    assert "error" not in {outcome.status for outcome in outcomes}
    assert_same_rows(warehouse.read("metric_history"), incremental_metrics)


def test_monitoring_failure_does_not_fail_refresh(warehouse):
    append_raw_envelopes(warehouse, "raw_candles", envelope(candle_json()))
    with stopping_before_commit("metric_history"), stopping_before_commit(
        "quality_report"
    ):
        statuses = refresh(warehouse, NOW, RefreshOptions(layers=["stg"]))
    assert [table.status for table in statuses] == ["passed"] * 2 + ["skipped"] * 4
    monitor_results_df = warehouse.read("check_results").filter("severity = 'warn'")
    assert (
        collect_sorted_values(monitor_results_df, "status", "failures")
        == [("error", None)] * 6
    )


def test_full_refresh_includes_late_data_missed_by_incremental_runs(warehouse):
    def get_volume_by_day():
        bars = collect_sorted_values(
            warehouse.read("daily_bars"), "trade_date", "daily_volume"
        )
        return {trade_date.day: volume for trade_date, volume in bars}

    def append_candles(load_day, *trade_days):
        envelopes = (
            envelope(candle_json(time_at(days=day - 1)), time_at(days=load_day))
            for day in trade_days
        )
        append_raw_envelopes(warehouse, "raw_candles", *envelopes)

    append_candles(10, 8, 10)
    refresh(warehouse, NOW, NO_MONITOR_OPTIONS)
    append_candles(10, 10)  # Load time equals the high-water mark, so it is not staged
    append_candles(11, 8, 9, 11)  # Day 8 falls outside the lookback window
    refresh(warehouse, LATER, NO_MONITOR_OPTIONS)
    assert get_volume_by_day() == {8: 10, 9: 10, 10: 10, 11: 10}

    staging_table = warehouse.table("candles")
    staging_table.append(
        make_df(warehouse.spark, "candles", [rows.make_candle(symbol="NOT IN RAW")])
    )
    refresh(warehouse, LATER, RefreshOptions(full=True, monitor=False))
    assert get_volume_by_day() == {8: 20, 9: 10, 10: 20, 11: 10}


@pytest.mark.parametrize(
    ("name", "update"),
    [("daily_bars", update_daily_bars), ("enriched_news", update_enriched_news)],
)
def test_incremental_update_is_idempotent_after_failure(
    warehouse, awkward, name, update
):
    shallow_clone_tables(warehouse, awkward, "candles", "articles")
    update(warehouse, EARLIER_RUN_TIME, loaded_before=EARLIER_RUN_TIME)
    with stopping_before_commit(name), pytest.raises(OSError, match=name):
        update(warehouse, NOW)
    for _ in range(2):
        update(warehouse, NOW)
    assert_same_rows(
        warehouse.read(name), run_reference_sql(awkward, f"{name}_incremental")
    )


def test_upsert_replaces_article_in_enriched_news(spark, warehouse):
    for title, run_time in [("Prices crash", NOW), ("Prices rally", LATER)]:
        documents_df = make_df(
            spark, "article_docs", [rows.make_article(title, seq_no=1, doc_id="a")]
        )
        upsert_documents(documents_df, warehouse.table("raw_articles"), run_time)
        refresh(
            warehouse,
            run_time,
            RefreshOptions(["stg", "ods"], quarantine=True, monitor=False),
        )
    assert collect_sorted_values(warehouse.read("enriched_news"), "sentiment") == [
        "positive"
    ]
    assert collect_sorted_values(
        warehouse.read("rejected_articles"), "title", "failed_checks"
    ) == [("Prices crash", ["unique(news_id)"])]


def test_refresh_options_reject_unknown_layer():
    with pytest.raises(ValueError, match="cannot refresh"):
        RefreshOptions(layers=["raw"])


def test_cycle_interrupted_at_each_stage_matches_uninterrupted_run(
    spark, warehouse, tmp_path
):
    # The invalid payloads are synthetic test data.
    candle_payloads = [
        rows.candle_payload(1, [rows.make_candle_array(0), rows.make_candle_array(1)]),
        rows.candle_payload(2, [rows.make_candle_array(0)], candle_interval="3m"),
        rows.candle_payload(3, "cut off"),
    ]
    feed_payloads = [
        rows.feed_payload(1, rows.make_rss_feed("<title>Rally</title>")),
        rows.feed_payload(2, "<rss>"),
    ]
    landing_paths = {
        CANDLES: rows.write_landing_file(
            tmp_path / "responses", "candle_payloads", candle_payloads
        ),
        ARTICLES: rows.write_landing_file(
            tmp_path / "feeds", "feed_payloads", feed_payloads
        ),
    }
    options = RefreshOptions(quarantine=True, monitor=False)
    baseline_warehouse = Warehouse(spark, str(tmp_path / "unbroken"))
    run_cycle(baseline_warehouse, landing_paths, NOW, options)
    assert collect_sorted_values(
        baseline_warehouse.read("rejected_feed_payloads"), "body"
    ) == ["<rss>"]
    assert collect_sorted_values(
        baseline_warehouse.read("daily_bars"), "candles_count"
    ) == [2]

    for table in (
        "candle_docs",
        "raw_candles",
        "articles",
        "daily_bars",
        "check_results",
    ):
        with stopping_before_commit(table), pytest.raises(OSError, match=table):
            run_cycle(warehouse, landing_paths, NOW, options)
    for _ in range(2):
        run_cycle(warehouse, landing_paths, NOW, options)
    for table in LAYER_BY_TABLE:
        assert_same_rows(
            warehouse.read(table), collect_dicts(baseline_warehouse.read(table))
        )
