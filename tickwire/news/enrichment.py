"""Enrich staged articles with derived columns used to group and filter reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire import schemas
from tickwire.functions.labels import keyword_sentiment
from tickwire.functions.times import day_of_week


def enrich_news(articles: DataFrame) -> DataFrame:
    """Add date parts, text lengths, the category count and headline sentiment.

    The transformation is stateless, so it works on both batch and streaming DataFrames.
    """
    published_at = F.col("pub_date")
    return articles.withColumns(
        {
            "pub_date_only": published_at.cast("date"),
            "pub_hour": F.hour(published_at),
            "pub_day_of_week": day_of_week(published_at),
            "title_length": F.length("title"),
            "description_length": F.length("description"),
            "categories_count": F.array_size("categories"),
            "sentiment": keyword_sentiment(F.col("title")),
        }
    ).select(*schemas.ENRICHED_NEWS.names)
