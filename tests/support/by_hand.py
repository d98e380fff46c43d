"""Simple reference implementations, using Python's standard parsers, of logic SQL cannot express."""

import json
import re
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from decimal import Decimal
from email.utils import parsedate_to_datetime
from xml.etree import ElementTree

from tests.support.rows import read_snapshot_rows


def read_distinct_payloads(snapshot: str, table: str) -> list[dict]:
    return list(
        {row["payload_id"]: row for row in read_snapshot_rows(snapshot, table)}.values()
    )


def parse_channel(payload: dict) -> ElementTree.Element | None:
    """Return the RSS channel element, or None if the feed is rejected."""
    root = _try_parse_xml(payload["body"]) if payload["http_status"] == 200 else None
    return root.find("channel") if root is not None and root.tag == "rss" else None


def expected_feed_entries(snapshot: str) -> list[dict]:
    return [
        _build_entry(payload, position, item)
        for payload in read_distinct_payloads(snapshot, "feed_payloads")
        if (channel := parse_channel(payload)) is not None
        for position, item in enumerate(channel.findall("item")[:50])
    ]


def expected_salvaged_entries(snapshot: str) -> list[dict]:
    return [
        _build_entry(payload, position, item)
        for payload in read_distinct_payloads(snapshot, "feed_payloads")
        if payload["http_status"] == 200
        and payload["body"]
        and parse_channel(payload) is None
        for position, item_xml in enumerate(
            re.findall("<item>.*?</item>", payload["body"], re.S)[:50]
        )
        if (item := _try_parse_xml(item_xml)) is not None
    ]


def expected_new_articles(snapshot: str, *order_by: str) -> list[dict]:
    """Return the first entry, sorted by ``order_by``, for each guid that is not stored yet."""
    stored_guids = {
        document["guid"] for document in read_snapshot_rows(snapshot, "article_docs")
    }
    entries = (
        entry
        for entry in expected_feed_entries(snapshot)
        if entry["guid"] not in stored_guids
    )
    first_entries = deduplicate_rows(entries, "guid", min, order_by)
    return [
        omit_keys(e, "position", "fetched_at") | {"created_at": e["fetched_at"]}
        for e in first_entries
    ]


def expected_unloaded_documents(
    snapshot: str, source_table: str, raw_table: str, select_row: Callable
) -> list[dict]:
    """Return one version of each document whose id is non-empty and not in the raw table."""
    excluded_ids = {
        None,
        "",
        *(envelope["id"] for envelope in read_snapshot_rows(snapshot, raw_table)),
    }
    documents = (
        row
        for row in read_snapshot_rows(snapshot, source_table)
        if row["doc_id"] not in excluded_ids
    )
    return deduplicate_rows(documents, "doc_id", select_row, ["seq_no"])


def deduplicate_rows(
    rows: Iterable[dict], key: str, select_row: Callable, order_by: Iterable[str]
) -> list[dict]:
    groups: dict[object, list[dict]] = {}
    for row in rows:
        groups.setdefault(row[key], []).append(row)
    return [
        select_row(group, key=lambda row: [row[name] for name in order_by])
        for group in groups.values()
    ]


def omit_keys(row: dict, *keys: str) -> dict:
    return {key: value for key, value in row.items() if key not in keys}


def expected_envelope_content(document: dict) -> dict:
    """Return the expected JSON content of a document's envelope."""
    key_mapping = {"doc_id": "_id", "candle_interval": "interval"}
    return {
        key_mapping.get(name, name): value
        for name, value in omit_keys(document, "seq_no").items()
    }


def parse_envelope(data: str) -> dict:
    """Parse an envelope's JSON, reading floats as exact decimals and timestamps as datetimes."""
    content = json.loads(data, parse_float=Decimal)
    timestamp_keys = content.keys() & {
        "open_time",
        "close_time",
        "pub_date",
        "created_at",
    }
    return content | {
        key: datetime.fromisoformat(content[key])
        for key in timestamp_keys
        if content[key]
    }


def _try_parse_xml(text: str | None) -> ElementTree.Element | None:
    try:
        return ElementTree.fromstring(text or "")
    except ElementTree.ParseError:
        return None


def _build_entry(payload: dict, position: int, item: ElementTree.Element) -> dict:
    def find_texts(tag: str) -> list[str]:
        return [(element.text or "").strip(" \t\r\n") for element in item.findall(tag)]

    def find_first_text(*tags: str) -> str:
        return next((text for tag in tags for text in find_texts(tag)), "")

    return {
        "payload_id": payload["payload_id"],
        "position": position,
        "fetched_at": payload["fetched_at"],
        "guid": find_first_text("guid", "link"),
        "source": payload["source"],
        "title": find_first_text("title"),
        "link": find_first_text("link"),
        "description": find_first_text("description"),
        "pub_date": _parse_utc_time(find_first_text("pubDate"))
        or payload["fetched_at"],
        "categories": [text for text in find_texts("category") if text],
    }


def _parse_utc_time(text: str) -> datetime | None:
    for parse in (parsedate_to_datetime, datetime.fromisoformat):
        try:
            timestamp = parse(text)
        except ValueError:
            continue
        if timestamp.tzinfo:
            return timestamp.astimezone(UTC).replace(tzinfo=None)
    return None
