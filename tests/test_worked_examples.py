"""Test queries on small inputs with hand-calculated results, including ties and nulls."""

from datetime import date, datetime

import pytest

from tests.support.compare import collect_sorted_values
from tests.support.rows import (
    make_article,
    time_at,
    make_candle,
    envelope,
    write_snapshot,
)
from tickwire.registry import QUERIES


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: QUERIES[query](
        spark, write_snapshot(tmp_path, **tables)
    )


def day(offset):
    return time_at(days=offset).date()


def test_ma_crossovers_skip_equal_averages(run):
    # The averages are equal for seven bars; then 101 > 100.875, 100 = 100, 99 < 99.3, 103 > 101.9.
    closes = [*[100] * 7, 107, 93, 93, None, 128]
    candles = [
        make_candle(time_at(days=n), close_price=close)
        for n, close in enumerate(closes)
    ]
    crossovers_df = run("average_crossovers", candles=candles)
    assert collect_sorted_values(crossovers_df, "trade_date", "direction", "ma_7d") == [
        (day(9), "down", 99),
        (day(11), "up", 103),
    ]


def test_backtest_holds_position_from_bar_after_entry_until_exit(run):
    # Enter at 120 and exit at 1. Price changes to and from the zero close do not affect the return.
    closes = [*[100] * 7, 90, 120, 240, 0, 50, 1, 60]
    candles = [
        make_candle(time_at(days=n), close_price=close)
        for n, close in enumerate(closes)
    ]
    (row,) = run("crossover_backtest", candles=candles).collect()
    assert tuple(row) == pytest.approx(("AAA", 14, 4, 1, 4, 288, 0.02))


def test_reversal_requires_larger_body_on_next_calendar_day(run):
    bodies = {
        0: (100, 90),
        1: (90, 108),
        2: (108, 90),
        4: (80, 120),
        5: (125, 75),
        6: (None, 200),
    }
    candles = [
        make_candle(time_at(days=offset), *body) for offset, body in bodies.items()
    ]
    reversals = sorted(run("reversal_patterns", candles=candles).collect())
    assert [(*row[1:4], str(row.next_change_pct)) for row in reversals] == [
        (day(1), "bullish_engulfing", 20, "-16.67"),
        (day(5), "bearish_engulfing", -40, "None"),
    ]


def test_confirmed_breakout_requires_close_outside_range_and_above_average_volume(run):
    last_bars = {
        "A": (201, 10, 10),
        "B": (49, 10, 25),
        "C": (200, 10, 99),
        "D": (201, 0, 1),
    }
    candles = []
    for symbol, (close, baseline_volume, volume) in last_bars.items():
        candles += [
            make_candle(time_at(days=2 * n), symbol=symbol, volume=baseline_volume)
            for n in range(7)
        ]
        candles.append(
            make_candle(
                time_at(days=20), close_price=close, symbol=symbol, volume=volume
            )
        )
    breakouts_df = run("volume_confirmed_breakouts", candles=candles)
    assert collect_sorted_values(
        breakouts_df, "symbol", "direction", "volume_ratio", "is_confirmed"
    ) == [
        ("A", "up", 1, False),
        ("B", "down", 2.5, True),
        ("D", "up", None, True),
    ]


def test_resampling_prefers_shorter_interval_when_coverage_is_equal(run):
    candles_15m = [
        make_candle(time_at(minutes=15 * n), n + 1, n + 2, candle_interval="15m")
        for n in range(4)
    ]
    duplicate = make_candle(time_at(), 77, candle_interval="15m")
    other_candles = [
        make_candle(time_at(), 88),
        make_candle(time_at(hours=1), volume=None),
        make_candle(candle_interval="30m"),
    ]
    resampled_df = run(
        "resample_candles", candles=[*candles_15m, duplicate, *other_candles]
    )
    columns = (
        "target_interval",
        "source_interval",
        "open_price",
        "close_price",
        "volume",
    )
    assert collect_sorted_values(resampled_df, *columns, "is_complete") == [
        (target, "15m", 1, 5, 40, target == "1h") for target in ("1d", "1h", "4h")
    ]


def test_duplicate_candles_are_ranked_by_load_time_then_id(run):
    duplicates = [("a", 2, 5), ("c", 1, None), ("b", 1, 7), ("d", 3, None)]
    candles = [
        make_candle(candle_id=i, process_at=time_at(days=load_day), volume=v)
        for i, load_day, v in duplicates
    ]
    duplicates_df = run(
        "duplicate_candles",
        candles=[*candles, make_candle(symbol=None), make_candle(symbol=None)],
    )
    assert [row[3:] for row in duplicates_df.collect()] == [(4, 3, "b", 5)]


def test_candle_is_late_if_loaded_since_run_and_older_than_lookback(run):
    def make_loaded_candle(candle_id, open_time, **overrides):
        return (
            make_candle(
                open_time, candle_id=candle_id, process_at=datetime(2025, 6, 10)
            )
            | overrides
        )

    candles = [
        make_candle(datetime(2025, 6, 9)),
        make_loaded_candle("on the edge", datetime(2025, 6, 8)),
        make_loaded_candle("late", datetime(2025, 6, 7, 23, 59)),
        make_loaded_candle("incomplete", datetime(2025, 6, 1), volume=None),
    ]
    assert collect_sorted_values(
        run("late_candles", candles=candles), "candle_id", "days_behind"
    ) == [("late", 1)]


def test_sentiment_leading_by_one_day_correlates_at_lag_one(run):
    titles_by_day = {0: ["rally"], 1: ["crash"], 2: ["rally", "rally", "crash"]}
    articles = [
        make_article(title, time_at(days=n))
        for n, titles in titles_by_day.items()
        for title in titles
    ]
    candles = [
        make_candle(time_at(days=n), 100, close)
        for n, close in ((1, 110), (2, 90), (3, 110))
    ]
    lags_df = run(
        "sentiment_lead_lag",
        articles=articles,
        candles=[*candles, make_candle(time_at(), 0)],
    )
    pair_counts, correlations = zip(
        *(row[2:] for row in sorted(lags_df.collect())), strict=True
    )
    assert pair_counts == (0, 0, 1, 2, 3, 2, 1)
    assert correlations == pytest.approx((None, None, None, -1, 1, -1, None))


def test_article_is_counted_once_per_tagged_symbol(run):
    articles = [
        make_article("rally", categories=[" aaa ", "AAA", "bbb", None]),
        make_article("crash", categories=["BBB", "CCC"]),
        make_article("crash", categories=None),
    ]
    open_prices = {"AAA": 125, "BBB": 50, "CCC": 0, "DDD": 50}
    candles = [
        make_candle(time_at(), price, symbol=symbol)
        for symbol, price in open_prices.items()
    ]
    impact_df = run("tagged_news_impact", articles=articles, candles=candles).drop(
        "trade_date"
    )
    assert collect_sorted_values(impact_df, *impact_df.columns) == [
        ("AAA", 1, 1, -20, "negative_correlation"),
        ("BBB", 2, 0, 100, "no_correlation"),
        ("CCC", 1, -1, None, "no_correlation"),
    ]


def test_unstaged_id_loaded_at_high_water_mark_is_stranded(run):
    ids = ["waiting", "waiting", "staged", "", None]
    backlog_df = run(
        "layer_backlog",
        candle_docs=[
            {"seq_no": seq_no, "doc_id": doc_id} for seq_no, doc_id in enumerate(ids)
        ],
        raw_candles=[
            envelope("{}", id="staged"),
            envelope("{}"),
            envelope("{}", time_at(seconds=1)),
        ],
        candles=[make_candle(candle_id="staged", process_at=time_at())],
        raw_articles=[envelope("{}")],
    )
    assert collect_sorted_values(backlog_df, *backlog_df.columns) == [
        ("articles", False, True, False, 1, 0),
        ("candles", False, True, False, 2, 1),
        ("candles", True, False, False, 1, 0),
        ("candles", True, True, True, 1, 0),
    ]


def test_return_model_fits_ridge_regression_with_at_least_ten_samples(run):
    # Returns alternate between +1 and -1, so ten samples give the coefficient -10 / (10 + 1).
    def make_alternating_candles(symbol, start_day):
        return [
            make_candle(time_at(days=n), 100, 99 + n % 2 * 2, symbol=symbol)
            for n in range(start_day, 152)
        ]

    forecast_df = run(
        "next_day_return_model",
        candles=make_alternating_candles("TEN", 141)
        + make_alternating_candles("NINE", 142),
    )
    assert collect_sorted_values(forecast_df, *forecast_df.columns) == [
        ("NINE", date(2025, 6, 1), 9, None, None),
        ("TEN", date(2025, 6, 1), 10, pytest.approx(-10 / 11), None),
    ]


def test_equal_prices_and_nulls_are_not_flagged_as_inconsistent(run):
    candles = [
        make_candle(high_price=100, low_price=100),
        make_candle(high_price=None, close_time=None),
        make_candle(time_at(), 0, 201, taker_buy_base_asset_volume=11),
    ]
    assert collect_sorted_values(
        run("implausible_candles", candles=candles), "fault"
    ) == [
        "body_above_high",
        "body_below_low",
        "price_not_positive",
        "taker_volume_above_total",
    ]


def test_keyword_accuracy_counts_only_valid_labels(run):
    labelled_titles = [
        ("Rally", "positive"),
        ("rally, rally", "negative"),
        ("rally or crash", None),
    ]
    articles = [make_article(title) for title, _ in labelled_titles]
    labels = [
        {**row, "label": label}
        for row, (_, label) in zip(articles, labelled_titles, strict=True)
    ]
    accuracy_df = run(
        "keyword_accuracy",
        articles=[*articles, make_article(None)],
        headline_labels=labels,
    )
    assert collect_sorted_values(accuracy_df, *accuracy_df.columns) == [
        ("crash", "negative", 1, 0, 0, None),
        ("rally", "positive", 3, 2, 1, 50),
    ]
