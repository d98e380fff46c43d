"""Test generic operators against brute-force results on data that spans buckets and blocks."""

from datetime import timedelta
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_sorted_values
from tests.support.rows import time_at, make_df
from tickwire.operators import timeseries
from tickwire.operators.boxplot import compute_boxplot_stats
from tickwire.operators.components import connected_components
from tickwire.operators.correlation import find_correlated_groups, find_correlated_pairs
from tickwire.operators.keys import KeySet, first_per_key, fits_broadcast, last_per_key
from tickwire.operators.ranking import with_row_number
from tickwire.schemas import DOUBLE, INT, TEXT, TIMESTAMP, columns

READINGS_SCHEMA = columns(series=TEXT, time=TIMESTAMP, value=DOUBLE)
OBSERVATIONS_SCHEMA = columns(series=TEXT, step=INT, value=DOUBLE)


@pytest.fixture(scope="module")
def readings():
    """Return three series: dense (thousands of rows a day), sparse (from before 1970), single-row."""
    rng, values = Random(3), [0.0, 1e-8, 5.0, 9e11]
    minute_offsets = {
        "dense": [*(step / 4 for step in range(5000)), *range(1440, 1500)],
        "sparse": [-30_000_000, *sorted(rng.sample(range(0, 150_000, 360), 150))],
        "single": [7],
    }
    return [
        {"series": name, "time": time_at(minutes=minute), "value": rng.choice(values)}
        for name, offsets in minute_offsets.items()
        for minute in offsets
    ]


def test_first_and_last_per_key_sort_nulls_first(spark):
    df = spark.sql(
        "VALUES ('a', 2, 'x'), ('a', NULL, 'y'), ('a', 1, NULL), (NULL, 1, 'z')"
    )
    assert collect_sorted_values(first_per_key(df, ["col1"], ["col2"]), "col3") == [
        "y",
        "z",
    ]
    assert collect_sorted_values(last_per_key(df, ["col1"], ["col2"]), "col3") == [
        "x",
        "z",
    ]


def test_key_lookups_match_with_and_without_broadcast(spark, readings, either_join):
    history_df = make_df(spark, READINGS_SCHEMA, readings)
    unmatched_rows = [
        {"series": "dense", "time": time_at(days=400)},
        {"series": None, "time": time_at()},
    ]
    batch_df = make_df(spark, READINGS_SCHEMA, readings[::500] + unmatched_rows)
    key_columns = ["series", "time"]
    key_set = KeySet(batch_df.union(batch_df), key_columns)
    assert key_set.is_small == (either_join == "broadcast")
    assert_same_rows(key_set.find_in(history_df), readings[::500])
    assert_same_rows(
        key_set.remove_from(history_df), [r for i, r in enumerate(readings) if i % 500]
    )
    assert_same_rows(key_set.missing_from(history_df).drop("value"), unmatched_rows * 2)


def test_fits_broadcast_rejects_many_rows_and_wide_rows(spark, monkeypatch):
    monkeypatch.setattr("tickwire.operators.keys.MAX_BROADCAST_BYTES", 10_000)
    assert fits_broadcast(spark.range(0)) and fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(1000))
    assert not fits_broadcast(
        spark.range(1).selectExpr("struct(id, repeat('x', 10000)) AS wide")
    )


def test_row_numbers_are_consecutive_across_full_and_empty_partitions(spark):
    df = spark.range(0, 1000, numPartitions=10).filter(
        "id BETWEEN 150 AND 249 OR id > 700"
    )
    ids = [*range(150, 250), *range(701, 1000)]
    assert collect_sorted_values(with_row_number(df, "n", start=5), "n", "id") == list(
        enumerate(ids, start=5)
    )


def test_boxplot_stats_interpolate_quartiles_and_use_inclusive_fences(spark):
    groups = {"outlier": [1, 2, 3, 10, None], "fence": [0, 3, 3, 5, 8], "none": [None]}
    rows = (
        {"g": name, "v": value} for name, values in groups.items() for value in values
    )
    stats_df = compute_boxplot_stats(
        make_df(spark, columns(g=TEXT, v=INT), rows), "v", "g"
    )
    assert collect_sorted_values(stats_df, *stats_df.columns) == [
        ("fence", 5, 3.0, 3.0, 5.0, 0, 8, 0),
        ("outlier", 4, 1.75, 2.5, 4.75, 1, 3, 1),
    ]


def test_finds_gaps_within_and_across_time_buckets(spark, readings):
    step = timedelta(hours=6)
    expected = [
        {"series": a["series"], "earlier": a["time"], "later": b["time"]}
        for a, b in pairwise(readings)
        if a["series"] == b["series"] and b["time"] - a["time"] > step
    ]
    df = make_df(spark, READINGS_SCHEMA, readings + readings[-9:])
    assert_same_rows(
        timeseries.find_gaps(df, ["series"], "time", F.lit(step)), expected
    )


def test_rolling_24h_window_excludes_row_exactly_24h_earlier(spark, readings):
    input_rows = readings[:400] + readings[5000:]
    expected = []
    for row in input_rows:
        window_values = [
            other["value"]
            for other in input_rows
            if other["series"] == row["series"]
            and timedelta(0) <= row["time"] - other["time"] < timedelta(days=1)
        ]
        stats = {
            "count": len(window_values),
            "high": max(window_values),
            "low": min(window_values),
        }
        expected.append({"series": row["series"], "time": row["time"], **stats})
    aggregates = {
        "count": timeseries.make_sum_aggregate(F.lit(1)),
        "high": timeseries.highest(F.col("value")),
        "low": timeseries.lowest(F.col("value")),
    }
    df = make_df(spark, READINGS_SCHEMA, input_rows)
    assert_same_rows(
        timeseries.with_rolling_24h_aggregates(df, ["series"], "time", aggregates),
        expected,
    )


def test_exponential_averages_match_recursive_formula(spark, readings):
    spans = {"fast": 2, "slow": 200}
    result_df = timeseries.with_exponential_averages(
        make_df(spark, READINGS_SCHEMA, readings), ["series"], "time", "value", spans
    )
    state, expected = {}, []
    for row in readings:
        for name, span in spans.items():
            previous = state.get((row["series"], name), row["value"])
            alpha = 2 / (span + 1)
            state[row["series"], name] = alpha * row["value"] + (1 - alpha) * previous
        averages = {name: state[row["series"], name] for name in spans}
        expected.append(row | averages)
    assert_same_rows(result_df, expected)


def test_asof_join_matches_latest_reading_within_24h_inclusive(spark):
    readings = [
        {"series": "a", "time": time_at(hours=hour), "value": float(hour)}
        for hour in (10, 23, 72)
    ]
    expected_by_hour = {
        9: None,
        10: 10.0,
        22: 10.0,
        24: 23.0,
        47: 23.0,
        47.01: None,
        71: None,
        96: 72.0,
    }
    expected = [
        {"series": "a", "time": time_at(hours=h), "value": v}
        for h, v in expected_by_hour.items()
    ]
    expected.append({"series": "unknown", "time": time_at(hours=23), "value": None})
    left_df = make_df(spark, READINGS_SCHEMA, expected).drop("value")
    joined_df = timeseries.asof_join_within_day(
        left_df, make_df(spark, READINGS_SCHEMA, readings), ["series"], "time", "value"
    )
    assert_same_rows(joined_df, expected)


def reference_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {
        node: min(component)
        for node, component in components.items()
        if len(component) > 1
    }


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = Random(5).sample(range(100), 100)
    edges = [*pairwise(chain), *((150, leaf) for leaf in range(140, 160)), (200, 200)]
    edges_df = make_df(
        spark, columns(a=INT, b=INT), ({"a": a, "b": b} for a, b in edges)
    )
    actual = collect_sorted_values(connected_components(edges_df), "node", "component")
    assert actual == sorted(reference_connected_components(edges).items())


@pytest.fixture(scope="module")
def series():
    """Return series with missing values that blend two latent factors in varying proportions.

    Also includes edge cases that are numerically unstable for sum-based correlation.
    """
    rng = np.random.default_rng(2)
    factor_a, factor_b = rng.normal(size=(2, 60))
    values = {
        f"s{index:02d}": np.cos(angle) * factor_a
        + np.sin(angle) * factor_b
        + rng.normal(0, 0.3, 60)
        for index, angle in enumerate(
            rng.permutation([*np.arange(0, 2, 0.2), 3.6, 3.7, 5])
        )
    }
    series = {
        name: {step: value for step, value in enumerate(row) if rng.random() < 0.85}
        for name, row in values.items()
    }
    non_overlapping_steps = range(100, 200)
    series["flat"] = dict.fromkeys(range(60), 0.1)
    series["flat where shared"] = dict.fromkeys(range(60), 0.1) | dict.fromkeys(
        non_overlapping_steps, 7.0
    )
    series["far from its median"] = dict(enumerate(factor_a)) | dict.fromkeys(
        non_overlapping_steps, 1e6
    )
    series["short"] = dict(enumerate(factor_a[:29]))
    return series


def make_observations_df(spark, series):
    rows = (
        {"series": name, "step": step, "value": value}
        for name, points in series.items()
        for step, value in points.items()
    )
    return make_df(spark, OBSERVATIONS_SCHEMA, rows)


def reference_correlations(series):
    for first, second in combinations(sorted(series), 2):
        common_steps = sorted(series[first].keys() & series[second].keys())
        x, y = (
            [series[name][step] for step in common_steps] for name in (first, second)
        )
        if len(common_steps) >= 30 and len(set(x)) > 1 and len(set(y)) > 1:
            r = float(np.corrcoef(x, y)[0, 1])
            yield {
                "first": first,
                "second": second,
                "common": len(common_steps),
                "r": r,
            }


@pytest.mark.parametrize("block_size", [2, 5, 100])
def test_correlated_pairs_are_independent_of_block_size(spark, series, block_size):
    expected = [pair for pair in reference_correlations(series) if abs(pair["r"]) > 0.5]
    assert_same_rows(
        find_correlated_pairs(make_observations_df(spark, series), 30, 0.5, block_size),
        expected,
    )


@pytest.mark.parametrize("block_size", [4, 100])
def test_correlated_groups_are_transitive_across_tiles(spark, series, block_size):
    edges = [
        (p["first"], p["second"])
        for p in reference_correlations(series)
        if p["r"] > 0.8
    ]
    expected = [
        {
            "series": name,
            "link_count": sum(name in edge for edge in edges),
            "group": group,
        }
        for name, group in reference_connected_components(edges).items()
    ]
    assert len({row["group"] for row in expected}) > 1
    assert_same_rows(
        find_correlated_groups(
            make_observations_df(spark, series), 30, 0.8, block_size
        ),
        expected,
    )


def test_tiles_with_insufficient_time_overlap_are_pruned(spark):
    def get_pairs_and_partition_count(shift):
        rows = (
            {
                "series": f"{period}{suffix}",
                "step": shift * period + step,
                "value": step**2 % (period + 7),
            }
            for period in range(6)
            for suffix in "ab"
            for step in range(40)
        )
        pairs_df = find_correlated_pairs(
            make_df(spark, OBSERVATIONS_SCHEMA, rows), 30, 0.99, block_size=2
        )
        return (
            collect_sorted_values(pairs_df, "first", "second"),
            pairs_df.rdd.getNumPartitions(),
        )

    expected_pairs = [(f"{period}a", f"{period}b") for period in range(6)]
    assert [
        get_pairs_and_partition_count(0),
        get_pairs_and_partition_count(10),
        get_pairs_and_partition_count(11),
    ] == [(expected_pairs, 21), (expected_pairs, 11), (expected_pairs, 6)]
