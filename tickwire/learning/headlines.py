"""Naive Bayes headline sentiment classifier, trained on title tokens and reader labels.

Training is a single counting pass, so it scales with the cluster and is deterministic. Feature
hashing keeps the model size fixed regardless of vocabulary size.
"""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.functions.labels import keyword_sentiment
from tickwire.functions.times import literal
from tickwire.operators.frames import from_values, union_all
from tickwire.operators.keys import last_per_key
from tickwire.schemas import TEXT, columns

# Ties resolve to the first class, so a model with no training data predicts neutral.
CLASSES = ["neutral", "positive", "negative"]
NUM_HASH_BUCKETS = 1 << 16


def get_labelled_headlines(
    articles: DataFrame, labels: DataFrame, cutoff: datetime | None = None
) -> DataFrame:
    """Return each article's latest title, with its ``label`` if it has a valid one.

    If ``cutoff`` is set, labels are kept only for articles published before it, which prevents
    label leakage downstream.
    """
    order_columns = ("process_at", "pub_date", "title")
    latest_df = last_per_key(
        articles.select("news_id", *order_columns), ["news_id"], order_columns
    )
    is_before_cutoff = F.col("pub_date") < literal(cutoff) if cutoff else F.lit(True)
    return latest_df.join(
        labels.filter(F.col("label").isin(CLASSES)), "news_id", "left"
    ).select(
        "news_id", "title", F.when(is_before_cutoff, F.col("label")).alias("label")
    )


def train(headlines: DataFrame, model_path: str) -> None:
    """Train on the labelled headlines and save the model to ``model_path``, which must not exist."""
    # One empty title per class smooths the priors and keeps every class in the model.
    smoothing_df = from_values(
        headlines.sparkSession, [(name,) for name in CLASSES], columns(label=TEXT)
    )
    training_df = union_all(
        [headlines.filter(F.col("label").isNotNull()), smoothing_df]
    )
    class_index = F.array_position(F.lit(CLASSES), F.col("label")) - 1
    features_df = _with_features(
        training_df.withColumn("label", class_index), NUM_HASH_BUCKETS
    )
    NaiveBayes().fit(features_df).save(model_path)


def score(headlines: DataFrame, model_path: str) -> DataFrame:
    """Predict each headline's sentiment with the saved model, alongside the keyword baseline."""
    model = NaiveBayesModel.load(model_path)
    return model.transform(_with_features(headlines, model.numFeatures)).select(
        "news_id",
        F.col("label").isNotNull().alias("is_training"),
        keyword_sentiment(F.col("title")).alias("keyword_sentiment"),
        F.get(F.lit(CLASSES), F.col("prediction").cast("int")).alias(
            "predicted_sentiment"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def _with_features(headlines: DataFrame, num_features: int) -> DataFrame:
    title = F.lower(F.coalesce("title", F.lit("")))
    tokens = F.regexp_extract_all(title, F.lit(r"[\p{L}\p{N}]++"), 0)
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(headlines.withColumn("words", tokens))
