"""Test bars, trends and marts on small inputs with manually calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_values
from tests.support.rows import make_article, time_at, make_candle, make_df
from tickwire.market import bars, trends
from tickwire.news.enrichment import enrich_news
from tickwire.news.impact import news_impact
from tickwire.news.sentiment import build_daily_sentiment
from tickwire.reports.advice import build_trading_advice
from tickwire.reports.features import (
    compute_feature_correlations,
    fit_sentiment_return_regression,
    build_symbol_features,
)
from tickwire.sources.snapshot import read_table


def make_bars_df(spark, **prices_by_symbol):
    """Build one daily bar per symbol and day from (open, close) price pairs."""
    candles = (
        make_candle(time_at(days=day), *prices, symbol=symbol, volume=10 + day)
        for symbol, history in prices_by_symbol.items()
        for day, prices in (
            history.items() if isinstance(history, dict) else enumerate(history)
        )
    )
    return bars.daily_bars(make_df(spark, "candles", candles))


def make_news_df(spark, titles_by_day, **overrides):
    articles = (
        make_article(title, time_at(days=day), **overrides)
        for day, titles in titles_by_day.items()
        for title in titles.split()
    )
    return enrich_news(make_df(spark, "articles", articles))


def test_daily_bar_uses_first_open_and_last_close(spark):
    candles = [
        make_candle(
            time_at(hours=23),
            108,
            110,
            high_price=111,
            low_price=107,
            quote_asset_volume=None,
        ),
        make_candle(time_at(hours=0), 100, 104, high_price=105, low_price=99),
        make_candle(time_at(hours=1), 104, 108, high_price=112, low_price=103),
        make_candle(time_at(hours=2), 1, None),
    ]
    (bar,) = bars.daily_bars(make_df(spark, "candles", candles)).collect()
    assert tuple(bar) == (
        "AAA",
        date(2025, 1, 1),
        100,
        112,
        99,
        110,
        30,
        2000,
        15,
        3,
        10,
        10,
    )


def test_daily_bar_aggregates_all_intervals_unless_filtered(spark):
    candles_df = make_df(
        spark,
        "candles",
        [
            make_candle(
                close_price=101, candle_interval="1m", close_time=time_at(minutes=1)
            ),
            make_candle(
                close_price=105, candle_interval="5m", close_time=time_at(minutes=5)
            ),
        ],
    )
    assert collect_sorted_values(
        bars.daily_bars(candles_df), "daily_close", "daily_volume"
    ) == [(105, 20)]
    assert collect_sorted_values(
        bars.daily_bars(candles_df, "1m"), "daily_close", "daily_volume"
    ) == [(101, 10)]


def test_merged_partial_bars_match_full_aggregation(spark, awkward):
    candles_df = read_table(spark, awkward, "candles")
    first_df, second_df = map(
        bars.partial_bars, candles_df.randomSplit([1.0, 2.0], seed=1)
    )
    merged_df = bars.finalize_bars(bars.merge_partial_bars(second_df.union(first_df)))
    assert_same_rows(merged_df, bars.daily_bars(candles_df))


def test_market_overview(spark):
    bars_df = make_bars_df(
        spark,
        a_rising=[(99 + i, 100 + i) for i in range(1, 36)],
        b_falling=[(201 - i, 200 - i) for i in range(1, 36)],
        c_young=[(99 + i, 100 + i) for i in range(1, 8)],
        d_below_a_cent=[(f"1.000{i}", f"1.000{i}") for i in range(1, 9)],
        e_single=[(100, 110)],
        f_with_gaps={0: (100, 110), 1: (110, 99), 19: (99, 99)},
        g_halfway=[(100, 100)] * 3 + [(100, "100.01")],
    )
    columns = (
        "symbol",
        "daily_change_pct",
        "ma_7d",
        "ma_30d",
        "volatility_7d",
        "trend_indicator",
    )
    actual = collect_sorted_values(trends.market_overview(bars_df), *columns)
    assert [" ".join(map(str, row)) for row in actual] == [
        "a_rising 0.75 132.00 120.50 0.01 uptrend",
        "b_falling -0.60 168.00 179.50 0.01 downtrend",
        "c_young 0.94 104.00 104.00 0.02 sideways",
        "d_below_a_cent 0.00 1.00 1.00 0.00 uptrend",
        "e_single 10.00 110.00 110.00 None sideways",
        "f_with_gaps 0.00 102.67 102.67 10.00 sideways",
        "g_halfway 0.01 100.00 100.00 0.01 sideways",
    ]


def test_extreme_prices_do_not_overflow(spark):
    max_price = "999999999999.99999999"
    bars_df = make_bars_df(
        spark, AAA=[("0.00000001", max_price), ("-0.00000001", max_price)] * 20
    )
    (row,) = collect_dicts(trends.market_overview(bars_df))
    assert row["ma_30d"] == 10**12
    assert row["daily_change_pct"] == -(10**22)
    assert trends.compute_volatility_boxplot(bars_df).first()["value_count"] == 39


def test_risk_thresholds_are_configurable(spark):
    bars_df = make_bars_df(
        spark, CALM=[(100, 100), (100, 101)], WILD=[(100, 100), (100, 110)]
    )
    ranking_df = trends.rank_by_volatility(
        trends.market_overview(bars_df), Decimal(8), Decimal(1)
    )
    assert collect_sorted_values(ranking_df, "position", "symbol", "risk_band") == [
        (1, "WILD", "medium"),
        (2, "CALM", "low"),
    ]


def test_news_impact_keeps_days_with_only_news_or_only_prices(spark):
    news_df = make_news_df(
        spark, {0: "rally rally crash", 1: "crash calm", 2: "rally", 4: "rally crash"}
    )
    bars_df = make_bars_df(
        spark,
        AAA={0: (100, 110), 1: (100, 90), 3: (100, 105), 4: (100, 101)},
        BBB=[(100, 98), (100, 103)],
    )
    metric_columns = (
        "news_count",
        "sentiment_score",
        "positive_ratio",
        "sentiment_price_correlation",
    )
    impact_df = news_impact(build_daily_sentiment(news_df), bars_df)
    actual = collect_sorted_values(
        impact_df, "analysis_date", "symbol", *metric_columns
    )
    assert [" ".join(map(str, row)) for row in actual] == [
        "2025-01-01 AAA 3 1 66.67 positive_correlation",
        "2025-01-01 BBB 3 1 66.67 negative_correlation",
        "2025-01-02 AAA 2 -1 0.00 positive_correlation",
        "2025-01-02 BBB 2 -1 0.00 negative_correlation",
        "2025-01-03 None 1 1 100.00 no_correlation",
        "2025-01-04 AAA 0 0 0.00 no_correlation",
        "2025-01-05 AAA 2 0 50.00 no_correlation",
    ]


def test_regression_fits_on_days_with_prices_and_predicts_all_days(spark):
    news_df = make_news_df(spark, {day: "rally " * day for day in range(4)})
    bars_df = make_bars_df(spark, AAA=[(100, 101), (100, 103), (100, 105)])
    fitted_df = fit_sentiment_return_regression(
        news_impact(build_daily_sentiment(news_df), bars_df)
    )
    assert collect_sorted_values(fitted_df, "fitted_change_pct") == pytest.approx(
        [1, 3, 5, 7]
    )


def test_constant_feature_has_null_correlation(spark):
    bars_df = make_bars_df(spark, AAA=[(100, 110)], BBB=[(100, 120)])
    impact_df = news_impact(
        build_daily_sentiment(make_news_df(spark, {0: "rally"})), bars_df
    )
    correlations_df = compute_feature_correlations(
        build_symbol_features(trends.market_overview(bars_df), impact_df)
    )
    correlations = {
        (row.feature_a, row.feature_b): row.r for row in correlations_df.collect()
    }
    assert correlations["current_price", "current_price"] == 1
    assert correlations["current_price", "avg_price_change_pct"] == pytest.approx(1)
    assert correlations["current_price", "total_news"] is None
    assert correlations["volatility_7d", "volatility_7d"] is None


def test_advice_requires_consistent_signals_and_recent_trading(spark):
    rising_prices = [(99 + i, 100 + i) for i in range(10)]
    volatile_prices = [(close - 20 * (close % 2), close) for _, close in rising_prices]
    bars_df = make_bars_df(
        spark,
        BACKED=volatile_prices,
        FALLING=[(201 - i, 200 - i) for i in range(10)],
        FLAT=[(100, 100)] * 10,
        RISING=rising_prices,
        SILENT=dict(enumerate(rising_prices, start=-4)),
        SWINGING=volatile_prices,
    )
    advice_df = build_trading_advice(
        bars_df, make_news_df(spark, {8: "rally"}, categories=["backed"])
    )
    assert collect_sorted_values(advice_df, "symbol", "score", "advice") == [
        ("BACKED", 3, "buy"),
        ("FALLING", -2, "sell"),
        ("FLAT", 0, "hold"),
        ("RISING", 2, "buy"),
        ("SILENT", 2, "hold"),
        ("SWINGING", 2, "hold"),
    ]
