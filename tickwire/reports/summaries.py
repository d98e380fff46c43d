"""Summary aggregations over the warehouse tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwire.functions.labels import AGREEMENT_LABELS
from tickwire.functions.numbers import percent
from tickwire.operators.frames import union_with_label

# The date or timestamp column used to compute each warehouse table's date range.
DATE_COLUMNS = {
    "raw_candles": "process_at",
    "raw_articles": "process_at",
    "candles": "open_time",
    "articles": "pub_date",
    "daily_bars": "trade_date",
    "enriched_news": "pub_date_only",
    "market_overview": "last_update_date",
    "news_impact": "analysis_date",
}


def summarize_table_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct symbol count and date range of each warehouse table."""

    def compute_coverage(df: DataFrame, date_col: str) -> DataFrame:
        symbol_count = (
            F.count_distinct("symbol") if "symbol" in df.columns else F.lit(None)
        )
        return df.agg(
            F.count("*").alias("row_count"),
            symbol_count.cast("long").alias("symbol_count"),
            F.min(date_col).cast("date").alias("first_date"),
            F.max(date_col).cast("date").alias("last_date"),
        )

    return union_with_label(
        "table_name",
        {
            name: compute_coverage(tables[name], date_col)
            for name, date_col in DATE_COLUMNS.items()
        },
    )


def compute_value_frequencies(**dfs_by_subject: DataFrame) -> DataFrame:
    """Count the values in single-column, low-cardinality DataFrames and rank them by frequency."""
    label_dfs = {name: df.toDF("label") for name, df in dfs_by_subject.items()}
    subject_window = Window.partitionBy("subject")
    return (
        union_with_label("subject", label_dfs)
        .groupBy("subject", "label")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "share_pct",
            percent(F.col("row_count"), F.sum("row_count").over(subject_window)),
        )
        .withColumn(
            "position",
            F.row_number().over(subject_window.orderBy(F.desc("row_count"), "label")),
        )
    )


def compute_label_frequencies(
    news_df: DataFrame, overview_df: DataFrame, impact_df: DataFrame
) -> DataFrame:
    """Return the count and percentage of each sentiment, trend and agreement label."""
    return compute_value_frequencies(
        sentiment=news_df.select("sentiment"),
        trend=overview_df.select("trend_indicator"),
        agreement=impact_df.select("sentiment_price_correlation"),
    )


def agreement_summary(impact_df: DataFrame) -> DataFrame:
    """Return one row with sentiment-price agreement counts, percentages and a majority flag."""
    total = F.count("*")
    counts = {
        name: F.count_if(F.col("sentiment_price_correlation") == label)
        for name, label in zip(
            ("positive", "negative", "unrelated"), AGREEMENT_LABELS, strict=True
        )
    }
    return impact_df.agg(
        total.alias("total_rows"),
        *(count.alias(f"{name}_rows") for name, count in counts.items()),
        *(percent(count, total).alias(f"{name}_pct") for name, count in counts.items()),
        (counts["positive"] * 2 > total).alias("mostly_agrees"),
    )


def build_dashboard_summary(
    overview_df: DataFrame, news_df: DataFrame, bars_df: DataFrame
) -> DataFrame:
    """Return the key market, news and trading metrics, one metric per row."""
    sentiment_counts_df = compute_value_frequencies(news=news_df.select("sentiment"))
    bar_stats_df = bars_df.agg(
        F.count("*").alias("bar_count"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    sections = {
        "market": _unpivot_metrics(
            overview_df,
            F.col("symbol"),
            numbers=("current_price", "volatility_7d"),
            texts=("trend_indicator",),
        ),
        "news": _unpivot_metrics(
            sentiment_counts_df.withColumnRenamed("row_count", "article_count"),
            F.col("label"),
            numbers=("article_count", "share_pct"),
        ),
        "trading": _unpivot_metrics(
            bar_stats_df,
            F.lit("all"),
            numbers=("bar_count",),
            texts=("first_date", "last_date"),
        ),
    }
    return union_with_label("section", sections)


def _unpivot_metrics(
    df: DataFrame,
    subject: Column,
    numbers: tuple[str, ...],
    texts: tuple[str, ...] = (),
) -> DataFrame:
    """Unpivot the given numeric and text columns into one row per subject and metric."""

    def build_metric_struct(name: str) -> Column:
        number_value, text_value = (
            (F.col(name), F.lit(None))
            if name in numbers
            else (F.lit(None), F.col(name))
        )
        return F.struct(
            F.lit(name).alias("metric"),
            number_value.cast("double").alias("number_value"),
            text_value.cast("string").alias("text_value"),
        )

    return df.select(
        subject.alias("subject"),
        F.inline(F.array(*map(build_metric_struct, numbers + texts))),
    )
