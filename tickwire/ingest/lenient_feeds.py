"""Lenient parsing of RSS, RDF and Atom feeds that tolerates malformed markup.

Entries and their elements are extracted with regexes instead of an XML parser, so unescaped
ampersands, HTML entities, unclosed tags and truncated bodies only affect the damaged element.
These feeds are untrusted input, so the HTML in titles and descriptions is sanitized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.functions.evaluation import let
from tickwire.functions.html import sanitize, unescape
from tickwire.functions.text import non_empty_terms
from tickwire.functions.times import parse_feed_time, parse_iso_time
from tickwire.functions.xml_values import is_malformed
from tickwire.ingest.feeds import normalize_entry
from tickwire.ingest.payloads import (
    deduplicate_payloads,
    get_payload_key,
    is_successful_response,
    with_parse_result,
)
from tickwire.operators.frames import filter_without_pushdown

# Offsets for the RFC 822 time zone names, plus UTC.
ZONE_OFFSETS = {
    "UT": "+0000",
    "UTC": "+0000",
    "Z": "+0000",
    "EST": "-0500",
    "EDT": "-0400",
    "CST": "-0600",
    "CDT": "-0500",
    "MST": "-0700",
    "MDT": "-0600",
    "PST": "-0800",
    "PDT": "-0700",
}

# Candidate tags for an entry's description and date, in order of precedence.
DESCRIPTION_TAGS = ("description", "summary", "content:encoded", "content")
DATE_TAGS = ("pubDate", "published", "issued", "dc:date", "updated")

# Nested elements whose ID, title, link and categories must not be mistaken for the entry's.
CONTAINER_TAGS = (
    "source",
    "author",
    "contributor",
    "image",
    "media:group",
    "media:content",
)

_NAMESPACE_PREFIX_PATTERN = r"(?:[\w.-]++:)?"
_SECTION_PATTERN = (
    r"(?s)<!\[CDATA\[.*?(?:\]\]>|\z)|<!--.*?(?:-->|\z)|.[^<]*+(?:<(?!!)[^<]*+)*+"
)
_ROOT_PATTERN = rf"(?i)<{_NAMESPACE_PREFIX_PATTERN}(?:rss|feed|RDF)[\s>/]"
_ENTRY_PATTERN = rf"(?is)<({_NAMESPACE_PREFIX_PATTERN}(?:item|entry))[\s>].*?(?=</\1\s*>|<\1[\s>]|\z)"
_ALTERNATE_LINK_PATTERN = r"""link(?![^<>]*\srel\s*=\s*["'](?!alternate))"""


def parse_any_feed(payloads: DataFrame) -> DataFrame:
    """Return one row per entry in the successful responses, with the strict parser's columns.

    Adds ``dialect`` (``rss``, ``rdf`` or ``atom``). Entries with no parseable content are dropped.
    """
    key_columns = get_payload_key(payloads)
    piece = F.col("piece")
    entries_df = (
        deduplicate_payloads(payloads.filter(is_successful_response()))
        .select(
            *key_columns,
            "fetched_at",
            "source",
            F.posexplode(_extract_entry_fragments()).alias("position", "piece"),
        )
        .withColumn("entry", _parse_entry(piece))
    )
    dialect = (
        F.when(piece.rlike(f"(?i)^<{_NAMESPACE_PREFIX_PATTERN}entry"), "atom")
        .when(piece.rlike(r"^<[^<>]*\srdf:about"), "rdf")
        .otherwise("rss")
    )
    return filter_without_pushdown(entries_df, _has_content(F.col("entry"))).select(
        *key_columns, "position", "fetched_at", "entry.*", dialect.alias("dialect")
    )


def parse_any_payloads(payloads: DataFrame, limit: int | None = None) -> DataFrame:
    """Parse each feed into a status and its first ``limit`` entries (all entries if None).

    Malformed feeds are flagged but accepted. A body is rejected only if it is not a feed at all.
    """
    entries = F.filter(
        F.transform(_extract_entry_fragments(), _parse_entry), _has_content
    )
    parsed_df = deduplicate_payloads(payloads).withColumn("entries", entries)
    is_feed = F.col("body").rlike(_ROOT_PATTERN) | (F.array_size("entries") > 0)
    parse_error = F.when(
        ~is_feed.eqNullSafe(True), "the body is no RSS, RDF or Atom feed"
    )
    malformed = is_malformed(F.col("body"))
    return with_parse_result(
        parsed_df, F.col("entries"), parse_error, limit, malformed
    ).drop("entries")


def _extract_entry_fragments() -> Column:
    """Extract the XML fragment of each entry in ``body``."""
    return F.regexp_extract_all(
        _normalize_markup(F.col("body")), F.lit(_ENTRY_PATTERN), 0
    )


def _normalize_markup(body: Column) -> Column:
    """Remove comments and convert CDATA to escaped text, so every remaining ``<`` is markup."""

    def normalize_section(section: Column) -> Column:
        text = F.regexp_replace(section, r"^<!\[CDATA\[|\]\]>\z", "")
        escaped = F.regexp_replace(F.regexp_replace(text, "&", "&amp;"), "<", "&lt;")
        is_cdata = section.startswith("<![CDATA[")
        is_comment = section.startswith("<!--")
        return F.when(is_cdata, escaped).when(~is_comment, section)

    return F.array_join(
        F.transform(
            F.regexp_extract_all(body, F.lit(_SECTION_PATTERN), 0), normalize_section
        ),
        "",
    )


def _parse_entry(piece: Column) -> Column:
    """Parse an entry fragment, using its first parseable date as the publication date."""

    def normalize_item(item: Column) -> Column:
        return normalize_entry(
            item,
            F.get(
                F.array_compact(F.transform(item["pubDate"], _parse_time_lenient)), 0
            ),
        )

    return let(
        let(
            _remove_elements(_strip_namespace_prefix(piece), *CONTAINER_TAGS),
            _extract_item_fields,
        ),
        normalize_item,
    )


def _has_content(entry: Column) -> Column:
    return (
        F.concat(entry["guid"], entry["title"], entry["link"], entry["description"])
        != ""
    )


def _strip_namespace_prefix(piece: Column) -> Column:
    """Strip the entry element's namespace prefix, if any, from all tags in the fragment."""
    prefix = F.regexp_extract(piece, f"^<({_NAMESPACE_PREFIX_PATTERN})", 1)
    for tag_start in (F.lit("<"), F.lit("</")):
        piece = F.replace(piece, F.concat(tag_start, prefix), tag_start)
    return piece


def _extract_item_fields(piece: Column) -> Column:
    """Map an entry's elements to RSS field names, ignoring tags nested in its description."""

    def build_item_struct(metadata_xml: Column) -> Column:
        ids = F.concat(
            _extract_texts(metadata_xml, "guid|id"),
            _extract_attributes(metadata_xml, "item", "rdf:about"),
        )
        links = F.concat(
            _extract_texts(metadata_xml, "link"),
            _extract_attributes(metadata_xml, _ALTERNATE_LINK_PATTERN, "href"),
        )
        categories = F.concat(
            _extract_texts(metadata_xml, "category|dc:subject"),
            _extract_attributes(metadata_xml, "category", "term"),
        )
        description = F.get(
            non_empty_terms(_extract_texts(piece, *DESCRIPTION_TAGS)), 0
        )
        return F.struct(
            ids.alias("guid"),
            F.transform(_extract_texts(metadata_xml, "title"), sanitize).alias("title"),
            non_empty_terms(links).alias("link"),
            F.array(sanitize(description)).alias("description"),
            _extract_texts(metadata_xml, *DATE_TAGS).alias("pubDate"),
            categories.alias("category"),
        )

    return let(_remove_elements(piece, *DESCRIPTION_TAGS), build_item_struct)


def _element_pattern(tag: str) -> str:
    return rf"(?is)<({tag})(?:\s[^<>]*+)?(?<!/)>(.*?)</\1\s*>"


def _remove_elements(piece: Column, *tags: str) -> Column:
    return F.regexp_replace(piece, _element_pattern("|".join(tags)), "")


def _extract_texts(piece: Column, *tags: str) -> Column:
    matches = (
        F.regexp_extract_all(piece, F.lit(_element_pattern(tag)), 2) for tag in tags
    )
    return _unescape_and_trim(F.concat(*matches))


def _extract_attributes(piece: Column, tag: str, attribute: str) -> Column:
    pattern = rf"""(?is)<{tag}(?:\s[^<>]*?)?\s{attribute}\s*=\s*(["'])(.*?)\1"""
    return _unescape_and_trim(F.regexp_extract_all(piece, F.lit(pattern), 2))


def _unescape_and_trim(texts: Column) -> Column:
    return F.transform(texts, lambda text: F.btrim(unescape(text), F.lit(" \t\r\n")))


def _parse_time_lenient(text: Column) -> Column:
    """Parse a feed timestamp, also accepting named zones and ISO 8601 with no offset (as UTC)."""
    return F.coalesce(
        let(_replace_zone_with_offset(text), parse_feed_time), parse_iso_time(text)
    )


def _replace_zone_with_offset(text: Column) -> Column:
    offsets = F.create_map(
        *(F.lit(part) for pair in ZONE_OFFSETS.items() for part in pair)
    )
    offset = F.try_element_at(offsets, F.substring_index(text, " ", -1))
    return F.coalesce(F.concat(F.regexp_replace(text, r"\w++\z", ""), offset), text)
