"""The candle and article record types, which share one pipeline but use separate tables."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from tickwire.ingest.candles import parse_candle_payloads
from tickwire.ingest.feeds import parse_feed_payloads
from tickwire.ingest.lenient_feeds import parse_any_payloads


@dataclass(frozen=True)
class RecordType:
    """Table names, parser and deduplication key for one record type.

    ``name`` is also the name of the staged table. Staging upserts on ``staged_key``, or appends
    if it is empty. ``series_key`` is the JSON key that identifies a record's source.
    """

    name: str
    payloads: str
    documents: str
    raw: str
    parse: Callable[[DataFrame], DataFrame]
    record_key: tuple[str, ...]
    staged_key: tuple[str, ...]
    series_key: str


CANDLES = RecordType(
    name="candles",
    payloads="candle_payloads",
    documents="candle_docs",
    raw="raw_candles",
    parse=parse_candle_payloads,
    record_key=("symbol", "candle_interval", "open_time"),
    staged_key=("candle_id",),
    series_key="symbol",
)
ARTICLES = RecordType(
    name="articles",
    payloads="feed_payloads",
    documents="article_docs",
    raw="raw_articles",
    parse=parse_feed_payloads,
    record_key=("guid",),
    staged_key=(),
    series_key="source",
)
RECORD_TYPES = (CANDLES, ARTICLES)


def build_article_record_type(any_feed: bool, entry_limit: int | None) -> RecordType:
    """Build the article record type with a lenient or strict parser and a per-payload entry limit."""
    parse = parse_any_payloads if any_feed else parse_feed_payloads
    return replace(ARTICLES, parse=partial(parse, limit=entry_limit))
