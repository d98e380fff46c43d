"""Parse RSS 2.0 feeds into article entries and recover valid entries from malformed feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickwire.functions.text import non_empty_terms
from tickwire.functions.times import parse_feed_time
from tickwire.functions.xml_values import parse_xml_document
from tickwire.ingest.payloads import deduplicate_payloads, records_of, with_parse_result
from tickwire.operators.frames import filter_without_pushdown
from tickwire.schemas import TEXT_ARRAY, columns

# Feeds list their newest entries first; entries past this limit were covered by earlier polls.
MAX_ENTRIES_PER_POLL = 50

# Fields are arrays because any child element of an item may be missing or repeated.
ITEM_SCHEMA = columns(
    guid=TEXT_ARRAY,
    title=TEXT_ARRAY,
    link=TEXT_ARRAY,
    description=TEXT_ARRAY,
    pubDate=TEXT_ARRAY,
    category=TEXT_ARRAY,
)
_RSS_SCHEMA = columns(channel=ArrayType(columns(item=ArrayType(ITEM_SCHEMA))))


def parse_feed_payloads(
    payloads: DataFrame, limit: int | None = MAX_ENTRIES_PER_POLL
) -> DataFrame:
    """Parse each feed into a status and its first ``limit`` entries (all entries if None)."""
    channel = F.get(parse_xml_document(F.col("body"), "rss", _RSS_SCHEMA)["channel"], 0)
    parsed_df = deduplicate_payloads(payloads).withColumn("channel", channel)
    entries_df = parsed_df.withColumn(
        "entries", F.transform("channel.item", _normalize_rss_entry)
    )
    parse_error = F.when(
        F.col("channel").isNull(), "the body is not well-formed RSS with a channel"
    )
    return with_parse_result(entries_df, F.col("entries"), parse_error, limit).drop(
        "channel", "entries"
    )


def parse_feed_entries(
    payloads: DataFrame, limit: int = MAX_ENTRIES_PER_POLL
) -> DataFrame:
    """Return one row per entry in the accepted feeds, including duplicates."""
    return records_of(parse_feed_payloads(payloads, limit))


def salvage_entries(
    rejected_df: DataFrame, limit: int = MAX_ENTRIES_PER_POLL
) -> DataFrame:
    """Recover the well-formed entries from feeds rejected with status ``bad_body``.

    Malformed entries still count toward ``position``, so gaps show where entries were dropped.
    """
    fragments = F.regexp_extract_all("body", F.lit("(?s)<item>.*?</item>"), 0)
    indexed_fragments = F.posexplode(F.slice(fragments, 1, limit)).alias(
        "position", "piece"
    )
    items_df = (
        rejected_df.filter(F.col("status") == "bad_body")
        .select("payload_id", "fetched_at", "source", indexed_fragments)
        .withColumn("item", parse_xml_document(F.col("piece"), "item", ITEM_SCHEMA))
    )
    return (
        filter_without_pushdown(items_df, F.col("item").isNotNull())
        .withColumn("entry", _normalize_rss_entry(F.col("item")))
        .select("payload_id", "position", "fetched_at", "entry.*")
    )


def normalize_entry(item: Column, published_at: Column) -> Column:
    """Normalize an item from a payload row into an entry struct, with defaults for missing fields.

    A missing GUID falls back to the link, and a missing or invalid date to ``fetched_at``.
    """

    def get_first_value(*tags: str) -> Column:
        return F.coalesce(*(F.get(item[tag], 0) for tag in tags), F.lit(""))

    return F.struct(
        get_first_value("guid", "link").alias("guid"),
        "source",
        get_first_value("title").alias("title"),
        get_first_value("link").alias("link"),
        get_first_value("description").alias("description"),
        F.coalesce(published_at, "fetched_at").alias("pub_date"),
        non_empty_terms(item["category"]).alias("categories"),
    )


def _normalize_rss_entry(item: Column) -> Column:
    return normalize_entry(item, parse_feed_time(F.get(item["pubDate"], 0)))
