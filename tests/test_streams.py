"""Test streaming queries across micro-batches: late data, restarts and reprocessed batches."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import rows
from tests.support.compare import collect_sorted_values
from tests.support.failures import stopping_before_commit
from tests.support.rows import (
    make_article,
    time_at,
    make_candle,
    envelope,
    write_landing_file,
)
from tickwire.ingest.kinds import ARTICLES
from tickwire.schemas import PARTIAL_BARS
from tickwire.sources.snapshot import read_table
from tickwire.streaming import ingestion, live, models
from tickwire.streaming.replay import write_landing_batches
from tickwire.streaming.runner import StreamRunner


@pytest.fixture
def streams(warehouse):
    return StreamRunner(warehouse)


def interrupt_and_resume_stream(table, start_query):
    with stopping_before_commit(table), pytest.raises(StreamingQueryException):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_replay_writes_every_row_once_and_in_order(spark, awkward, tmp_path):
    payloads_df = read_table(spark, awkward, "candle_payloads")
    ids = collect_sorted_values(payloads_df, "payload_id")
    landing_dir = str(tmp_path)
    ids_after_each_batch = [
        collect_sorted_values(spark.read.parquet(landing_dir), "payload_id")
        for _ in write_landing_batches(
            payloads_df, "payload_id", landing_dir, batches=4
        )
    ]
    assert len({len(written_ids) for written_ids in ids_after_each_batch}) == 4
    assert all(
        written_ids == ids[: len(written_ids)] for written_ids in ids_after_each_batch
    )
    assert ids_after_each_batch[-1] == ids


def test_late_candle_updates_daily_bar_exactly_once(streams, tmp_path):
    landing_dir = write_landing_file(
        tmp_path / "in",
        "candles",
        [make_candle(time_at(hours=5), 7), make_candle(time_at(days=90))],
    )
    models.start_daily_bars(streams, landing_dir).awaitTermination()
    write_landing_file(tmp_path / "in", "candles", [make_candle(time_at(hours=1), 3)])
    interrupt_and_resume_stream(
        "ods/daily_bars", lambda: models.start_daily_bars(streams, landing_dir)
    )
    bars_df = streams.warehouse.read("daily_bars")
    assert collect_sorted_values(bars_df, "daily_open", "candles_count") == [
        (3, 2),
        (100, 1),
    ]


def test_state_keeps_one_row_per_key_across_batches(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "BATCHES_PER_COMPACTION", 4)
    for minute in range(6):
        landing_dir = write_landing_file(
            tmp_path / "in", "candles", [make_candle(time_at(minutes=minute))]
        )
    streams = StreamRunner(warehouse, max_files=1)
    models.start_daily_bars(streams, landing_dir).awaitTermination()
    state_table = streams.state("daily_bars", "partial_bars", PARTIAL_BARS)
    assert collect_sorted_values(state_table.read(), "candles_count") == [6]
    assert len(state_table.version().paths) == 1


def test_live_bars_deduplicate_candles_and_drop_data_behind_watermark(
    streams, tmp_path
):
    def ingest_and_get_counts(*hours):
        landing_dir = write_landing_file(
            tmp_path / "in",
            "candles",
            [make_candle(time_at(hours=hour)) for hour in hours],
        )
        live.start_live_bars(streams, landing_dir).awaitTermination()
        bars = collect_sorted_values(
            streams.warehouse.read("live_bars"), "trade_date", "candles_count"
        )
        return {trade_date.day: count for trade_date, count in bars}

    assert ingest_and_get_counts(0, 0, 23, 24) == {1: 2, 2: 1}
    assert ingest_and_get_counts(23, 1, 96) == {1: 3, 2: 1, 5: 1}
    assert ingest_and_get_counts(2, 95) == {1: 3, 2: 1, 4: 1, 5: 1}


def test_market_overview_keeps_inactive_symbols_and_evicts_old_days(streams, tmp_path):
    history = [make_candle(time_at(days=day)) for day in range(40)] + [
        make_candle(symbol="SILENT")
    ]
    landing_dir = write_landing_file(tmp_path / "in", "candles", history)
    models.start_market_overview(streams, landing_dir).awaitTermination()
    late_candles = [
        make_candle(time_at(days=day, hours=1), close_price=130) for day in (9, 10)
    ]
    write_landing_file(
        tmp_path / "in",
        "candles",
        [*late_candles, make_candle(time_at(days=39, hours=1))],
    )
    interrupt_and_resume_stream(
        "dm/market_overview", lambda: models.start_market_overview(streams, landing_dir)
    )
    mart_df = streams.warehouse.read("market_overview")
    assert collect_sorted_values(mart_df, "symbol", "ma_30d", "volume_24h") == [
        ("AAA", 101, 20),
        ("SILENT", 100, 10),
    ]


def test_running_news_impact_stream_updates_on_new_candles_or_articles(
    warehouse, tmp_path
):
    candles_dir = tmp_path / "candles"
    articles_dir = tmp_path / "articles"
    landing_dirs = write_landing_file(candles_dir, "candles", []), write_landing_file(
        articles_dir, "articles", [make_article("rally")]
    )
    query = models.start_news_impact(
        StreamRunner(warehouse, "100 milliseconds", max_files=1), *landing_dirs
    )

    def process_and_read_mart():
        query.processAllAvailable()
        return collect_sorted_values(
            warehouse.read("news_impact"), "symbol", "sentiment_score"
        )

    try:
        assert process_and_read_mart() == [(None, 1)]
        write_landing_file(
            candles_dir, "candles", [make_candle(), make_candle(symbol="BBB")]
        )
        assert process_and_read_mart() == [("AAA", 1), ("BBB", 1)]
        write_landing_file(
            articles_dir, "articles", [make_article("crash"), make_article("crash")]
        )
        assert process_and_read_mart() == [("AAA", -1), ("BBB", -1)]
    finally:
        query.stop()


def test_news_enrichment_is_idempotent_when_batch_is_reprocessed(streams, tmp_path):
    envelopes = [envelope(rows.article_json()), envelope("not JSON")]
    landing_dir = write_landing_file(tmp_path / "in", "raw_articles", envelopes)
    interrupt_and_resume_stream(
        "rejected_raw_articles",
        lambda: models.start_enriching_news(streams, landing_dir),
    )
    assert collect_sorted_values(
        streams.warehouse.read("enriched_news"), "sentiment"
    ) == ["positive"]
    assert collect_sorted_values(
        streams.warehouse.read("rejected_raw_articles"), "field_name"
    ) == ["$"]

    query = models.start_enriching_news(streams, landing_dir)
    query.awaitTermination()
    reader_offsets = streams.warehouse.table("enriched_news").version().marks
    assert reader_offsets == {f"enriched_news {query.id}": 0}


def test_staging_keeps_latest_candle_load_regardless_of_arrival_order(
    streams, tmp_path
):
    for hour in (2, 3, 1):
        raw_candle = envelope(
            rows.candle_json(close=hour), time_at(hours=hour), id="same"
        )
        landing_dir = write_landing_file(tmp_path / "in", "raw_candles", [raw_candle])
        ingestion.start_staging_candles(streams, landing_dir).awaitTermination()
    assert collect_sorted_values(streams.warehouse.read("candles"), "close_price") == [
        3
    ]


def test_redelivered_feed_adds_no_duplicates(streams, tmp_path):
    payloads = [
        rows.feed_payload(1, rows.make_rss_feed("<guid>a</guid>")),
        rows.feed_payload(2, ""),
    ]
    for _ in range(2):
        landing_dir = write_landing_file(tmp_path / "in", "feed_payloads", payloads)
        ingestion.start_collecting(streams, landing_dir, ARTICLES).awaitTermination()
    assert collect_sorted_values(streams.warehouse.read("article_docs"), "guid") == [
        "a"
    ]
    assert collect_sorted_values(
        streams.warehouse.read("rejected_feed_payloads"), "payload_id"
    ) == [2]
