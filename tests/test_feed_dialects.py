"""Check that the lenient parser matches an XML parser on well-formed RSS, RDF and Atom feeds."""

import re
from datetime import datetime
from email.utils import parsedate_to_datetime
from xml.etree import ElementTree

import pytest

from tests.support import by_hand
from tests.support.compare import collect_dicts
from tickwire.functions.times import to_naive_utc
from tickwire.ingest.lenient_feeds import parse_any_feed
from tickwire.sources.snapshot import read_table

NAMESPACES = {
    "atom": "http://www.w3.org/2005/Atom",
    "rss1": "http://purl.org/rss/1.0/",
    "dc": "http://purl.org/dc/elements/1.1/",
}
RDF_ABOUT_ATTRIBUTE = "{http://www.w3.org/1999/02/22-rdf-syntax-ns#}about"


@pytest.fixture(scope="module")
def entries(spark, sample):
    return collect_dicts(
        parse_any_feed(read_table(spark, sample, "mixed_feed_payloads"))
    )


def find_children(element, *paths):
    return [child for path in paths for child in element.findall(path, NAMESPACES)]


def parse_valid_times(elements):
    for element in elements:
        for parse in (datetime.fromisoformat, parsedate_to_datetime):
            try:
                yield to_naive_utc(parse(element.text))
            except ValueError:
                continue


def reference_parse_entry(item, fetched_at):
    links = find_children(item, "link", "rss1:link", "atom:link")
    alternate_links = (
        link for link in links if link.get("rel", "alternate") == "alternate"
    )
    link = next((element.get("href", element.text) for element in alternate_links), "")
    ids = (element.text for element in find_children(item, "guid", "atom:id"))
    date_elements = find_children(
        item, "pubDate", "atom:published", "dc:date", "atom:updated"
    )
    category_elements = find_children(item, "category", "dc:subject", "atom:category")
    terms = (
        child.get("term", child.text or "").strip()
        for child in item
        if child in category_elements
    )
    return {
        "guid": next(ids, item.get(RDF_ABOUT_ATTRIBUTE, link)).strip(),
        "link": link.strip(),
        "pub_date": next(parse_valid_times(date_elements), fetched_at),
        "categories": list(filter(None, terms)),
    }


def test_ids_links_dates_and_categories_match_reference_parser(sample, entries):
    entries_by_key = {
        (entry["payload_id"], entry["position"]): entry for entry in entries
    }
    compared_dialects = set()
    for payload in by_hand.read_distinct_payloads(sample, "mixed_feed_payloads"):
        try:
            root = ElementTree.fromstring(
                payload["body"] if payload["http_status"] == 200 else ""
            )
        except (ElementTree.ParseError, TypeError):
            continue
        for position, item in enumerate(
            find_children(root, "channel/item", "rss1:item", "atom:entry")
        ):
            entry = entries_by_key[payload["payload_id"], position]
            expected = reference_parse_entry(item, payload["fetched_at"])
            assert {name: entry[name] for name in expected} == expected
            compared_dialects.add(entry["dialect"])
    assert compared_dialects == {"rss", "rdf", "atom"}


def test_descriptions_contain_no_active_content(entries):
    active_content_pattern = (
        r"(?i)<(script|style|iframe|object|embed)|<\w[^>]*(\son\w+=|javascript:)"
    )
    assert [
        entry
        for entry in entries
        if re.search(active_content_pattern, entry["description"])
    ] == []
