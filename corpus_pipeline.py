"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the snapshot directory. All stages
but the last are filters: they return a subset of the input rows with all columns unchanged, and
empty input gives empty output. The classifiers are trained on the snapshot's labels, so a
document's prediction does not depend on which other documents remain.
"""

from pyspark.sql import DataFrame, SparkSession

from tickwire.llm import language_id, toxicity
from tickwire.llm.bpe import Tokenizer
from tickwire.llm.corpus import Corpus
from tickwire.llm.exact_dedup import exact_duplicates
from tickwire.llm.packing import pack_documents
from tickwire.llm.simhash import near_duplicates
from tickwire.llm.survivors import drop_duplicate_documents
from tickwire.sources.scratch import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a low language ID score, including those with null or empty text.

    If the snapshot has no language labels to train on, all documents are kept.
    """
    model = Corpus(spark, sf_dir).language_model()
    if not model.families:
        return docs
    return docs.filter(model.predict("text")["score"] > language_id.MIN_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely toxic. Null and empty texts get the lowest toxicity score."""
    return docs.filter(
        Corpus(spark, sf_dir).toxicity_model().score("text") < toxicity.THRESHOLD
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the highest ID. Null text is treated as empty."""
    return drop_duplicate_documents(docs, exact_duplicates)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID per SimHash group. Texts with no words form one group."""
    return drop_duplicate_documents(docs, near_duplicates)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into training sequences. Null text is treated as empty."""
    return pack_documents(docs, Tokenizer.from_file())


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the snapshot's documents and return the final stage's output.

    Each stage writes Parquet to ``<output_dir>/<stage name>``. ``output_dir`` defaults to a new
    shared scratch directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = Corpus(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
