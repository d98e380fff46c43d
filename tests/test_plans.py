"""Test the physical plan properties that scalability depends on."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_values
from tests.support.rows import NOW, time_at, make_candle, make_df
from tickwire import schemas
from tickwire.ingest import candles, feeds, payloads, staging
from tickwire.market import bars, series, trends
from tickwire.news import impact, sentiment
from tickwire.news.enrichment import enrich_news
from tickwire.sources.scratch import cached, new_scratch_path
from tickwire.sources.snapshot import read_table


@pytest.fixture
def table(spark, sample):
    return lambda name: read_table(spark, sample, name)


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_partitionings(plan):
    """Return the partitioning keys of each shuffle, in reverse execution order."""
    matches = re.findall(r"- Exchange (?:\w+\((.*?), \d+\)|SinglePartition)", plan)
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


def count_function_calls(df, function_name):
    return (
        df._jdf.queryExecution().optimizedPlan().toString().count(f"{function_name}(")
    )


def test_daily_bars_use_one_scan_and_one_shuffle(table):
    plan = get_final_plan(bars.daily_bars(table("candles")))
    assert plan.count("FileScan") == 1
    assert get_shuffle_partitionings(plan) == ["symbol, trade_date"]


def test_market_overview_limits_rows_per_symbol_before_shuffle(table):
    plan = get_final_plan(trends.market_overview(bars.daily_bars(table("candles"))))
    assert get_shuffle_partitionings(plan) == ["symbol", "symbol, trade_date"]
    assert "row_number(), 30, Partial" in plan


def test_daily_sentiment_prunes_description_column(table):
    plan = get_final_plan(
        sentiment.build_daily_sentiment(enrich_news(table("articles")))
    )
    assert "ReadSchema: struct<title:string,pub_date:timestamp_ntz>" in plan


def test_news_impact_does_not_shuffle_daily_bars(table, warehouse):
    stored_bars_df = warehouse.table("daily_bars").replace(
        bars.daily_bars(table("candles")).selectExpr("*", "NULL AS processed_dttm")
    )
    mart_df = impact.news_impact(
        sentiment.build_daily_sentiment(enrich_news(table("articles"))), stored_bars_df
    )
    assert "SortMergeJoin" not in get_final_plan(mart_df)
    assert sorted(get_shuffle_partitionings(get_final_plan(mart_df))) == [
        "analysis_date",
        "news_date",
    ]


@pytest.mark.parametrize(
    ("transform", "expected"),
    [
        (series.rolling_24h_stats, ["_stretch", "open_time"]),
        (series.exponential_averages, ["_stretch", "candle_interval", "open_time"]),
        (series.candle_gaps, ["_stretch", "candle_interval", "open_time"]),
    ],
)
def test_series_are_partitioned_by_time_and_scanned_once(table, transform, expected):
    plan = get_final_plan(transform(table("candles")))
    assert plan.count("FileScan") == 1
    assert (
        sorted(keys.split(", ")[-1] for keys in get_shuffle_partitionings(plan))
        == expected
    )


@pytest.mark.parametrize("days", [1000, 6000])
def test_rolling_stats_task_size_stays_bounded_as_series_grows(
    spark, monkeypatch, days
):
    monkeypatch.setattr(
        "tickwire.operators.timeseries.ROWS_PER_TASK", 200, raising=False
    )
    history_df = make_df(
        spark,
        schemas.CANDLES,
        [make_candle(time_at(hours=12 * n)) for n in range(2 * days)],
    )
    stats_df = series.rolling_24h_stats(history_df).withColumn(
        "task", F.spark_partition_id()
    )
    actual = collect_sorted_values(
        stats_df, "open_time", "candle_count", "volume_24h", "task"
    )
    full_window_rows = [(time_at(hours=12 * n), 2, 20) for n in range(1, 2 * days)]
    assert [row[:3] for row in actual] == [(time_at(), 1, 10), *full_window_rows]
    assert max(Counter(row[3] for row in actual).values()) <= 400


def test_accepted_and_rejected_outputs_each_parse_input_once(table):
    unpacked_df = staging.unpack(table("raw_candles"), schemas.CANDLES, NOW)
    parsed_candles_df = candles.parse_candle_payloads(table("candle_payloads"))
    parsed_feeds_df = feeds.parse_feed_payloads(table("feed_payloads"))
    for df in (
        staging.get_accepted_rows(unpacked_df),
        staging.get_rejected_envelopes(unpacked_df, "raw"),
    ):
        assert count_function_calls(df, "regexp_replace") == 1
    for select_output in (payloads.records_of, payloads.rejected_payloads):
        assert (
            count_function_calls(select_output(parsed_candles_df), "regexp_replace")
            == 1
        )
        assert count_function_calls(select_output(parsed_feeds_df), "from_xml") == 1


def test_small_cached_batch_is_coalesced_and_unpersisted_on_exit(table):
    batch_df = table("candles").groupBy("symbol").count()
    with cached(batch_df):
        batch_df.count()
        assert batch_df.select("symbol").rdd.getNumPartitions() == 1
    assert not batch_df.storageLevel.useMemory


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "trial")
    second_path = new_scratch_path(spark, "trial")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir") + "/")
