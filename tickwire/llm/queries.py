"""Queries that run each corpus operator on a full snapshot table with production parameters."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.llm import bpe, lm_scoring, packing, quality, toxicity, warc
from tickwire.llm.corpus import LANGUAGE_FOLD, QUALITY_FOLD, TOXICITY_FOLD, Corpus
from tickwire.llm.embedding_dedup import find_near_duplicate_vectors
from tickwire.llm.exact_dedup import exact_duplicates
from tickwire.llm.simhash import near_duplicates
from tickwire.sources.scratch import new_scratch_path
from tickwire.sources.snapshot import SNAPSHOT_TIME


def exact_duplicate_documents(
    spark: SparkSession, snapshot: str, index_location: str | None = None
) -> DataFrame:
    """Map each document to the canonical document with identical text."""
    return exact_duplicates(Corpus(spark, snapshot).read("documents"), index_location)


def toxicity_scores(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    corpus = Corpus(spark, snapshot)
    score = corpus.toxicity_model().score("text")
    scored = corpus.read("documents").select("doc_id", score.alias("score"))
    return _classify_scores(scored, TOXICITY_FOLD.holds_out(), toxicity.THRESHOLD)


def packed_sequences(
    spark: SparkSession, snapshot: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the sequence id and offset assigned to each document piece."""
    docs = Corpus(spark, snapshot).read("documents")
    return packing.pack_documents(
        docs, bpe.Tokenizer.from_file(tokenizer_path), with_ids=False
    )


def token_round_trip(
    spark: SparkSession, snapshot: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = bpe.Tokenizer.from_file(tokenizer_path)
    docs = Corpus(spark, snapshot).read("documents")
    return bpe.round_trip(docs, tokenizer).select(
        "doc_id",
        F.array_size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(
    spark: SparkSession,
    snapshot: str,
    location: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Write all pages to WARC archives and read back each record's metadata."""
    location = location or new_scratch_path(spark, "archives")
    warc.write_archives(Corpus(spark, snapshot).read("pages"), location, run_time)
    return warc.read_archives(spark, location, with_payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def backoff_scores(spark: SparkSession, snapshot: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return lm_scoring.score_leave_one_out(Corpus(spark, snapshot).read("documents"))


def document_languages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's predicted language and whether its label was held out of training."""
    corpus = Corpus(spark, snapshot)
    predicted = corpus.language_model().predict("text").alias("predicted")
    held_out = LANGUAGE_FOLD.holds_out().alias("held_out")
    docs = corpus.read("documents")
    return docs.select("doc_id", predicted).select("doc_id", held_out, "predicted.*")


def quality_scores(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out of training."""
    corpus = Corpus(spark, snapshot)
    scored = corpus.quality_model().score(corpus.read("documents"))
    return _classify_scores(scored, QUALITY_FOLD.holds_out(), quality.THRESHOLD)


def near_duplicate_embeddings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each vector's near-duplicate count and connected component."""
    return find_near_duplicate_vectors(Corpus(spark, snapshot).read("embeddings"))


def near_duplicate_documents(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component of near duplicates."""
    return near_duplicates(Corpus(spark, snapshot).read("documents"))


def _classify_scores(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
