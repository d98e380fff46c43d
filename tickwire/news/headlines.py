"""Select the latest articles for display."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwire.functions.text import preview
from tickwire.operators.frames import where_present
from tickwire.operators.ranking import top_n_per_key, top_n_rows

_DISPLAY_COLUMNS = (
    "news_id",
    "pub_date",
    "pub_date_only",
    "title",
    "sentiment",
    "title_length",
    "description_length",
    "categories_count",
)
_TIEBREAK_COLUMNS = ("news_id", "title", "description_length", "categories_count")


def get_latest_news(news: DataFrame, count: int = 1000) -> DataFrame:
    """Return the ``count`` most recently published articles with a 1-based ``position``."""
    order_by = [F.desc("pub_date"), *map(F.asc_nulls_last, _TIEBREAK_COLUMNS)]
    published_news = where_present(news, "pub_date").select(*_DISPLAY_COLUMNS)
    return top_n_rows(published_news, order_by, count, "position").select(
        "position", *_DISPLAY_COLUMNS
    )


def get_sentiment_examples(
    news: DataFrame, pool_size: int = 20, per_sentiment: int = 3
) -> DataFrame:
    """Select headlines per sentiment from the latest ``pool_size`` articles to spot-check labels."""
    candidates = get_latest_news(news, pool_size).withColumn(
        "pool_count", F.count("*").over(Window.partitionBy("sentiment"))
    )
    examples = top_n_per_key(
        candidates, ["sentiment"], [F.asc("position")], per_sentiment, "place"
    )
    return examples.select(
        "sentiment",
        F.col("place").alias("position"),
        "news_id",
        preview(F.col("title")).alias("preview"),
        "pool_count",
    )
