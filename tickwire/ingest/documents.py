"""Assign document IDs and wrap documents in raw-layer envelopes."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.functions.json_values import get_top_level_fields
from tickwire.functions.text import is_filled
from tickwire.functions.times import EPOCH, literal
from tickwire.operators.keys import first_per_key, last_per_key
from tickwire.sources.json_files import LOSSLESS_JSON_OPTIONS

# Maps column names to envelope JSON keys, where the two differ.
ENVELOPE_KEYS: Mapping[str, str] = {"doc_id": "_id", "candle_interval": "interval"}

# Ordering and lineage columns, which are excluded from the document content.
_METADATA_COLUMNS = ("seq_no", "payload_id")


def generate_document_id(
    created_at: Column, key_columns: Sequence[Column | str]
) -> Column:
    """Build an ID from the creation time in epoch seconds and a hash of the key columns.

    IDs are deterministic, so a retry produces the same ID. They also sort by time, which lets
    lookups for a recent batch skip older files in a large table.
    """
    time_prefix = F.format_string("%08x", (created_at - literal(EPOCH)).cast("long"))
    digest = F.sha2(F.to_json(F.struct(*key_columns), LOSSLESS_JSON_OPTIONS), 256)
    return F.concat(time_prefix, F.substring(digest, 1, 32))


def to_documents(records: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add ``doc_id`` and ``created_at`` to polled records, which must be unique on ``key_columns``."""
    return records.withColumns(
        {
            "doc_id": generate_document_id(F.col("fetched_at"), key_columns),
            "created_at": F.col("fetched_at"),
        }
    )


def with_defaults(
    documents: DataFrame, batch_time: datetime, batch_number: int
) -> DataFrame:
    """Fill in missing IDs and creation times. ``seq_no`` must be unique within the batch."""
    batch_timestamp = literal(batch_time)
    generated_id = generate_document_id(
        batch_timestamp, [F.lit(batch_number).alias("batch"), "seq_no"]
    )
    return documents.withColumns(
        {
            "doc_id": F.when(is_filled(F.col("doc_id")), F.col("doc_id")).otherwise(
                generated_id
            ),
            "created_at": F.coalesce("created_at", batch_timestamp),
        }
    )


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest exported version of each document, dropping those without an ID."""
    return last_per_key(
        documents.filter(is_filled(F.col("doc_id"))), ["doc_id"], ["seq_no"]
    )


def get_earliest_documents(documents: DataFrame) -> DataFrame:
    """Return the earliest exported version of each document, dropping those without an ID."""
    return first_per_key(
        documents.filter(is_filled(F.col("doc_id"))), ["doc_id"], ["seq_no"]
    )


def extract_document_ids(documents: DataFrame) -> DataFrame:
    """Extract ``id`` from the JSON in ``data``, setting ``reason`` if there is no valid ID.

    The ID comes from the top-level ``_id`` key, which must be an integer or a non-empty string.
    """
    id_field = F.get(
        F.filter("fields", lambda field: field["name"] == ENVELOPE_KEYS["doc_id"]), 0
    )
    is_non_empty_string = (id_field["json_type"] == "string") & (
        id_field["value"] != ""
    )
    is_integer = (id_field["json_type"] == "number") & id_field["value"].rlike(
        r"^-?\d+$"
    )
    reason = F.when(F.col("fields").isNull(), "the text is no JSON object").when(
        F.col("id").isNull(), "_id is neither an integer nor a non-empty text"
    )
    return (
        documents.withColumn("fields", get_top_level_fields(F.col("data")))
        .withColumn("id", F.when(is_non_empty_string | is_integer, id_field["value"]))
        .withColumn("reason", reason)
        .drop("fields")
    )


def to_envelopes(documents: DataFrame, load_time: datetime) -> DataFrame:
    """Serialize documents to JSON envelopes, preserving nulls, precision and fractional seconds."""
    content_columns = [
        F.col(name).alias(ENVELOPE_KEYS.get(name, name))
        for name in documents.columns
        if name not in _METADATA_COLUMNS
    ]
    return documents.select(
        F.col("doc_id").alias("id"),
        literal(load_time).alias("process_at"),
        F.to_json(F.struct(*content_columns), LOSSLESS_JSON_OPTIONS).alias("data"),
        "seq_no",
    )
