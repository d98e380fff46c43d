"""Analysis job that writes the dataset for each chart and summary."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tickwire.market import patterns, trends
from tickwire.news import headlines, sentiment
from tickwire.reports import features, summaries, views
from tickwire.session import map_concurrently
from tickwire.sources.scratch import cached
from tickwire.sources.table import Table


def write_analysis(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite one table per report under ``output_dir`` and return the stored tables by name.

    ``tables`` holds the eight warehouse tables. Each DataFrame is pinned to the table version it
    was opened at, so all reports are consistent even if a refresh runs concurrently.
    """
    bars_df = tables["daily_bars"]
    news_df = tables["enriched_news"]
    overview_df = tables["market_overview"]
    impact_df = tables["news_impact"]
    with (
        cached(features.build_symbol_features(overview_df, impact_df)) as features_df,
        cached(features.compute_feature_correlations(features_df)) as correlations_df,
    ):
        report_builders: dict[str, Callable[[], DataFrame]] = {
            "notable_correlations": lambda: features.filter_notable_correlations(
                correlations_df
            ),
            "table_coverage": lambda: summaries.summarize_table_coverage(tables),
            "impact_report_view": lambda: views.impact_report_view(impact_df),
            "dashboard_summary": lambda: summaries.build_dashboard_summary(
                overview_df, news_df, bars_df
            ),
            "label_shares": lambda: summaries.compute_label_frequencies(
                news_df, overview_df, impact_df
            ),
            "sentiment_return_fit": lambda: features.fit_sentiment_return_regression(
                impact_df
            ),
            "agreement_summary": lambda: summaries.agreement_summary(impact_df),
            "volatility_ranking": lambda: trends.rank_by_volatility(overview_df),
            "market_overview": lambda: overview_df.drop("processed_dttm"),
            "candlestick_shapes": lambda: patterns.compute_candlestick_shapes(bars_df),
            "symbol_summary": lambda: patterns.summarize_symbols(bars_df),
            "leading_symbol_prices": lambda: patterns.get_recent_symbol_prices(bars_df),
            "latest_news": lambda: headlines.get_latest_news(news_df),
            "sentiment_examples": lambda: headlines.get_sentiment_examples(news_df),
            "recent_sentiment_matrix": lambda: sentiment.build_recent_sentiment_matrix(
                news_df
            ),
            "title_length_box": lambda: sentiment.compute_title_length_boxplot(news_df),
            "news_per_day": lambda: sentiment.count_news_per_day(news_df),
            "daily_sentiment": lambda: sentiment.build_daily_sentiment(news_df),
            "symbol_features": lambda: features_df,
            "feature_correlations": lambda: correlations_df,
        }

        def write_report(name: str) -> DataFrame:
            df = report_builders[name]()
            return Table(df.sparkSession, f"{output_dir}/{name}", df.schema).replace(df)

        return dict(
            zip(
                report_builders,
                map_concurrently(bars_df.sparkSession, write_report, report_builders),
                strict=True,
            )
        )
