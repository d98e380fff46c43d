"""Evaluate the keyword sentiment rule against reader labels to find unreliable keywords."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.functions.labels import NEGATIVE_WORDS, POSITIVE_WORDS
from tickwire.functions.numbers import percent
from tickwire.functions.text import contains_any


def keyword_accuracy(headlines: DataFrame) -> DataFrame:
    """Return each matched keyword's headline count and agreement rate with the reader labels."""
    keywords = (*POSITIVE_WORDS, *NEGATIVE_WORDS)
    matches = F.array(
        *(
            F.when(contains_any(F.col("title"), [keyword]), keyword)
            for keyword in keywords
        )
    )
    sentiment = F.when(F.col("keyword").isin(*POSITIVE_WORDS), "positive").otherwise(
        "negative"
    )
    labelled_count = F.count("label")
    agreeing_count = F.count_if(F.col("label") == F.col("sentiment"))
    return (
        headlines.withColumn("keyword", F.explode(F.array_compact(matches)))
        .withColumn("sentiment", sentiment)
        .groupBy("keyword", "sentiment")
        .agg(
            F.count("*").alias("headline_count"),
            labelled_count.alias("labelled_count"),
            agreeing_count.alias("agreeing_count"),
            percent(agreeing_count, labelled_count).alias("agreeing_pct"),
        )
    )
