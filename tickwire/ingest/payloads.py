"""What candle responses and news feeds share: a verdict on each payload, and its records.

A *parsed* frame has one row per distinct payload. Beside the payload's own columns it holds
``status``, the ``reason`` for a rejection, the list of ``records`` that the body held, how many
more a limit ``cut``, and whether it ``is_malformed`` but could be read nonetheless.

If several landing folders number their payloads separately, ``landing`` tells them apart.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.operators.frames import filter_without_pushdown

HTTP_OK = 200


def get_payload_key(payloads: DataFrame) -> list[str]:
    """The columns that identify a payload."""
    return [name for name in ("landing", "payload_id") if name in payloads.columns]


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Count a payload that landed more than once only once."""
    return payloads.dropDuplicates(get_payload_key(payloads))


def is_successful_response() -> Column:
    """True if the poll got a successful response."""
    return F.col("http_status").eqNullSafe(HTTP_OK)


def with_parse_result(
    payloads: DataFrame,
    records: Column,
    fault: Column,
    limit: int | None = None,
    is_malformed: Column | bool = False,
) -> DataFrame:
    """Make a parsed frame from each body's records and its fault, which is null if it has none.

    The body is kept only where the payload is rejected, since only the quarantine needs it.
    """
    http_fault = F.coalesce(
        F.concat(F.lit("HTTP status "), "http_status"), F.lit("no response")
    )
    accepted = F.col("reason").isNull()
    status = (
        F.when(accepted, "accepted")
        .when(is_successful_response(), "bad_body")
        .otherwise("http_error")
    )
    kept = records if limit is None else F.slice(records, 1, limit)
    cut = F.lit(0) if limit is None else F.array_size(records) - limit
    return payloads.withColumn(
        "reason", F.when(is_successful_response(), fault).otherwise(http_fault)
    ).withColumns(
        {
            "status": status,
            "records": F.when(accepted, kept),
            "cut": F.greatest(F.when(accepted, cut), F.lit(0)).cast("long"),
            "is_malformed": accepted & F.lit(is_malformed),
            "body": F.when(~accepted, F.col("body")),
        }
    )


def records_of(parsed: DataFrame) -> DataFrame:
    """One row per record of the accepted payloads, with its position in the payload from 0."""
    # Exploding the bare column would add an inferred filter that parses every body again.
    records = F.posexplode(F.coalesce("records", F.array())).alias("position", "record")
    key = get_payload_key(parsed)
    return parsed.select(*key, "fetched_at", records).select(
        *key, "position", "fetched_at", "record.*"
    )


def rejected_payloads(parsed: DataFrame) -> DataFrame:
    """The payloads that gave no records, with the status and the reason."""
    return filter_without_pushdown(parsed, F.col("reason").isNotNull()).drop("records")


def ingest_summary(kind: str, parsed: DataFrame, added: DataFrame) -> DataFrame:
    """Account for each payload: its status, and the records it fetched, added, skipped and cut."""
    key = get_payload_key(parsed)
    counts = added.groupBy(*key).agg(F.count("*").alias("added"))
    fetched = F.coalesce(F.array_size("records"), F.lit(0)).cast("long")
    skipped = (F.col("fetched") - F.col("added")).alias("skipped")
    figures = ("status", "fetched", "added", skipped, "cut", "is_malformed")
    return (
        parsed.withColumn("fetched", fetched)
        .join(counts, key, "left")
        .fillna({"added": 0})
        .select(F.lit(kind).alias("kind"), *key, *figures)
    )
