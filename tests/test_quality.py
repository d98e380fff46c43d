"""Test data quality checks and anomaly monitors on injected faults, and sketch error bounds."""

import math
from collections import Counter, defaultdict
from itertools import islice, permutations

from tests.support.compare import parametrize_queries, collect_sorted_values
from tests.support.rows import (
    NOW,
    make_article,
    time_at,
    make_candle,
    envelope,
    make_df,
    read_snapshot_rows,
)
from tickwire.quality import queries
from tickwire.quality.anomalies import ProfileMonitor, RowCountMonitor, run_monitors
from tickwire.quality.audits import check_freshness
from tickwire.quality.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    run_checks,
)
from tickwire.quality.quarantine import split_staged_table
from tickwire.quality.suite import CHECKS, MONITORS
from tickwire.sources.snapshot import read_table


def test_suite_declares_47_checks_and_10_monitors():
    assert Counter(check.name for check in set(CHECKS)) == {
        "not_null": 36,
        "unique": 6,
        "accepted_values": 4,
        "relationship": 1,
    }
    assert (
        len({(monitor.table, monitor.column, monitor.name) for monitor in MONITORS})
        == 10
    )


def test_each_check_type_counts_its_failures(spark):
    tables = {
        "child": spark.sql(
            "SELECT explode(array('a', 'b', 'b', 'b', 'C', NULL, NULL)) AS v"
        ),
        "parent": spark.sql("SELECT explode(array('a', 'c', NULL)) AS v"),
    }
    checks = [
        NotNull("child", "v"),
        Unique("child", "v"),
        AcceptedValues("child", "v", ("a", "c")),
        Relationship("child", "v", "parent"),
        Unique("parent", "v"),
    ]
    results_df = run_checks(tables, checks)
    assert collect_sorted_values(
        results_df, "table_name", "check_name", "failures", "status"
    ) == [
        ("child", "accepted_values", 2, "fail"),
        ("child", "not_null", 2, "fail"),
        ("child", "relationship", 4, "fail"),
        ("child", "unique", 1, "fail"),
        ("parent", "unique", 0, "pass"),
    ]


def test_every_staged_row_is_either_valid_or_quarantined(spark, awkward):
    for table_name in ("candles", "articles"):
        staged_df = read_table(spark, awkward, table_name)
        valid_df, quarantined_df = split_staged_table(staged_df, table_name)
        combined_df = valid_df.union(quarantined_df.drop("failed_checks"))
        assert Counter(map(str, combined_df.collect())) == Counter(
            map(str, staged_df.collect())
        )
        results_df = run_checks(
            {table_name: valid_df},
            [check for check in CHECKS if check.table == table_name],
        )
        assert set(collect_sorted_values(results_df, "status")) == {"pass"}
    reasons = {
        reason for row in quarantined_df.collect() for reason in row.failed_checks
    }
    assert {"not_null(title)", "unique(news_id)"} <= reasons


def get_anomalous_days(df, monitor):
    anomalies_df = run_monitors({monitor: df}).filter("is_anomaly")
    return {(row.metric, row.bucket_date.day) for row in anomalies_df.collect()}


def test_spike_is_flagged_only_with_enough_history(spark):
    daily_counts = [9, 30, *[9, 11] * 7, 20]
    articles = (
        make_article(process_at=time_at(days=d))
        for d, n in enumerate(daily_counts)
        for _ in range(n)
    )
    anomalies = get_anomalous_days(
        make_df(spark, "articles", articles), RowCountMonitor("articles", "process_at")
    )
    assert anomalies == {("row_count", 17)}


def test_exactly_three_standard_deviations_is_not_flagged(spark):
    histories = list(islice(permutations([1, 1, 1, 2, 3, 3, 3]), 0, None, 100))
    articles = (
        make_article(process_at=time_at(days=day), source=str(source))
        for source, history in enumerate(histories)
        for day, count in enumerate([*history, 5])
        for _ in range(count)
    )
    monitor = RowCountMonitor("articles", "process_at", ("source",))
    assert get_anomalous_days(make_df(spark, "articles", articles), monitor) == set()


def test_feed_dropping_to_zero_rows_is_flagged(spark):
    articles = [
        make_article(process_at=time_at(days=day), source=None) for day in range(8)
    ]
    articles.append(make_article(process_at=time_at(days=8)))
    monitor = RowCountMonitor("articles", "process_at", ("source",))
    assert get_anomalous_days(make_df(spark, "articles", articles), monitor) == {
        ("row_count", 9)
    }


def test_rounding_error_in_constant_mean_is_not_flagged(spark):
    candles = [
        make_candle(process_at=time_at(days=day), volume=volume)
        for day in range(20)
        for volume in ["0.1", "0.7"] * (day + 1)
    ]
    monitor = ProfileMonitor("candles", "process_at", "volume")
    anomalies = get_anomalous_days(make_df(spark, "candles", candles), monitor)
    assert "mean" not in {metric for metric, _ in anomalies}


def test_freshness_status_changes_only_above_threshold(spark):
    ages = (-1, 12, 13, 24, 25)
    raw_df = make_df(
        spark,
        "raw_candles",
        (envelope("{}", NOW - (time_at(hours=h) - time_at())) for h in ages),
    )
    freshness_df = check_freshness(raw_df, raw_df.id, NOW).filter("series IS NOT NULL")
    statuses = ("pass", "pass", "warn", "warn", "error")
    assert collect_sorted_values(freshness_df, "age_hours", "status") == list(
        zip(ages, statuses, strict=True)
    )


@parametrize_queries("approx_candle_quantiles")
def test_approx_quantiles_are_within_rank_error_bound(snapshot, result):
    values = defaultdict(list)
    for row in read_snapshot_rows(snapshot, "candles"):
        if row["open_price"] and row["close_price"] is not None:
            change_pct = (
                100 * (row["close_price"] - row["open_price"]) / row["open_price"]
            )
            values[row["candle_interval"], "change_pct"].append(float(change_pct))
        if row["quote_asset_volume"] is not None:
            values[row["candle_interval"], "quote_volume"].append(
                float(row["quote_asset_volume"])
            )

    assert len(result) == 5 * len(values)
    for row in result:
        sorted_values = sorted(values[row["candle_interval"], row["measure"]])
        count = len(sorted_values)
        quantile = row["percent"] / 100
        lower_bound = sorted_values[max(math.floor((quantile - 0.001) * count), 1) - 1]
        upper_bound = sorted_values[
            min(math.ceil((quantile + 0.001) * count), count) - 1
        ]
        assert row["value_count"] == count
        assert (
            lower_bound - 1e-12 * abs(lower_bound)
            <= row["estimate"]
            <= upper_bound + 1e-12 * abs(upper_bound)
        )


@parametrize_queries("approx_distinct_profile")
def test_approx_distinct_counts_are_within_five_percent(snapshot, result):
    values = defaultdict(list)
    for table_name, column_names in queries.KEY_COLUMNS.items():
        for row in read_snapshot_rows(snapshot, table_name):
            for column in column_names:
                for period in (f"{row['process_at']:%Y-%m}", "all"):
                    values[table_name, column, period] += (
                        [] if row[column] is None else [row[column]]
                    )

    assert len(result) == len(values)
    for row in result:
        column_values = values[row["table_name"], row["column_name"], row["period"]]
        assert row["value_count"] == len(column_values)
        assert abs(row["distinct_estimate"] - len(set(column_values))) <= 0.05 * len(
            set(column_values)
        )
