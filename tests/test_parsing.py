"""Test payload and envelope parsing against known results. All malformed bodies are synthetic."""

from datetime import datetime
from decimal import Decimal

from tests.support import rows
from tests.support.compare import collect_dicts, collect_sorted_values
from tests.support.rows import NOW, make_df
from tickwire import schemas
from tickwire.ingest.candles import decode_candles, parse_candle_payloads
from tickwire.ingest.feeds import (
    parse_feed_entries,
    parse_feed_payloads,
    salvage_entries,
)
from tickwire.ingest.lenient_feeds import parse_any_feed
from tickwire.ingest.payloads import rejected_payloads
from tickwire.ingest.staging import get_accepted_rows, get_rejected_envelopes, unpack


def make_feed_payloads_df(spark, *bodies):
    return make_df(
        spark, "feed_payloads", (rows.feed_payload(*pair) for pair in enumerate(bodies))
    )


def unpack_json_texts(spark, schema, *json_texts):
    envelopes = (
        rows.envelope(text, id=str(index)) for index, text in enumerate(json_texts)
    )
    return unpack(make_df(spark, schemas.ENVELOPES, envelopes), schema, NOW)


def test_candle_fields_are_decoded_by_position(spark):
    body = '[[1735689600000,123456789012.12345678,"2",3e0,"4","5",1735693199999,6,"7",8,9]]'
    payloads_df = make_df(spark, "candle_payloads", [rows.candle_payload(1, body)] * 2)
    assert [tuple(row) for row in decode_candles(payloads_df).collect()] == [
        (
            *(1, 0, rows.time_at(days=1, hours=1), "AAA", "1m"),
            *(datetime(2025, 1, 1), datetime(2025, 1, 1, 0, 59, 59, 999000)),
            *(Decimal("123456789012.12345678"), 2, 3, 4, 5, 6, 7, 8, 9),
        )
    ]


def test_one_invalid_value_rejects_entire_payload(spark):
    valid_candle = rows.make_candle_array()
    payloads = [
        rows.candle_payload(0, [valid_candle, rows.make_candle_array(close="n/a")]),
        rows.candle_payload(1, [valid_candle, [1.5, *valid_candle[1:]]]),
        rows.candle_payload(2, '{"code": 0}'),
        rows.candle_payload(3, [valid_candle], http_status=429),
        rows.candle_payload(4, None, http_status=None),
        rows.candle_payload(5, []),
    ]
    rejected_df = rejected_payloads(
        parse_candle_payloads(make_df(spark, "candle_payloads", payloads))
    )
    assert collect_sorted_values(rejected_df, "payload_id", "status", "reason") == [
        (0, "bad_body", "a candle has a value that is missing or does not fit"),
        (1, "bad_body", "a candle has a value that is missing or does not fit"),
        (2, "bad_body", "the body is not a JSON array of arrays"),
        (3, "http_error", "HTTP status 429"),
        (4, "http_error", "no response"),
    ]


def test_record_limit_keeps_latest_records_per_payload(spark):
    candle_arrays = [rows.make_candle_array(minute) for minute in range(3)]
    candles_df = decode_candles(
        make_df(spark, "candle_payloads", [rows.candle_payload(0, candle_arrays)]), 2
    )
    assert collect_sorted_values(candles_df, "open_time") == [
        rows.time_at(minutes=1),
        rows.time_at(minutes=2),
    ]
    entries_df = parse_feed_entries(
        make_feed_payloads_df(
            spark, rows.make_rss_feed("<guid>a</guid>", "<guid>b</guid>")
        ),
        1,
    )
    assert collect_sorted_values(entries_df, "guid") == ["a"]


def test_missing_feed_entry_fields_get_defaults(spark):
    full_item = (
        '<guid isPermaLink="false">007</guid>'
        "<title>Tokens rally</title><media:title>x</media:title>"
        "<link>https://example.org/a</link><description><![CDATA[<p>x</p>]]></description>"
        "<pubDate>Mon, 06 Jan 2025 01:00:00 +0300</pubDate><category>coins</category><category/>"
    )
    minimal_item = "<link>https://example.org/b</link><pubDate>soon</pubDate>"
    entries_df = parse_feed_entries(
        make_feed_payloads_df(
            spark, "\ufeff" + rows.make_rss_feed(full_item, minimal_item)
        )
    )
    assert collect_sorted_values(
        entries_df, "guid", "title", "description", "pub_date", "categories"
    ) == [
        ("007", "Tokens rally", "<p>x</p>", datetime(2025, 1, 5, 22), ["coins"]),
        ("https://example.org/b", "", "", rows.time_at(days=1), []),
    ]


def test_feed_parser_does_not_resolve_external_entities(spark, tmp_path):
    (tmp_path / "private").write_text("private")
    doctype = f'<!DOCTYPE rss [<!ENTITY e SYSTEM "file://{tmp_path}/private">]>'
    body = f"{doctype}<rss><channel><item><title>&e;</title></item></channel></rss>"
    assert "private" not in collect_sorted_values(
        parse_feed_entries(make_feed_payloads_df(spark, body)), "title"
    )


def test_salvaged_entries_keep_original_positions(spark):
    items = (
        "<guid>a</guid>",
        "<guid>b & c</guid>",
        "<guid>d</guid>",
        "<guid>cut off</guid>",
    )
    rejected_df = rejected_payloads(
        parse_feed_payloads(
            make_feed_payloads_df(spark, rows.make_rss_feed(*items)[:-25])
        )
    )
    assert collect_sorted_values(salvage_entries(rejected_df), "position", "guid") == [
        (0, "a"),
        (2, "d"),
    ]


def test_atom_entries_are_parsed_into_rss_fields(spark):
    body = """<feed xmlns="http://www.w3.org/2005/Atom"><title>Feed</title>
        <entry xml:lang="en"><id>urn:1</id><title type="html">Up &amp; away</title>
        <link rel="self" href="https://a.example/self"/><link href='https://a.example/?a=1&amp;b'/>
        <updated>2025-02-01T00:00:00Z</updated><published>2025-01-06T01:00:00+03:00</published>
        <category term="coins"/><content type="xhtml"><p onclick="go()">Text</p></content>
        </entry></feed>"""
    entries_df = parse_any_feed(make_feed_payloads_df(spark, body))
    (entry,) = collect_dicts(entries_df.drop("payload_id", "fetched_at", "source"))
    assert entry == {
        "position": 0,
        "guid": "urn:1",
        "title": "Up & away",
        "link": "https://a.example/?a=1&b",
        "description": "<p>Text</p>",
        "pub_date": datetime(2025, 1, 5, 22),
        "categories": ["coins"],
        "dialect": "atom",
    }


def test_only_strict_parser_limits_entries_and_reports_dropped_count(spark):
    long_feed_df = make_feed_payloads_df(
        spark, rows.make_rss_feed(*(f"<guid>{index}</guid>" for index in range(60)))
    )
    assert collect_sorted_values(parse_any_feed(long_feed_df), "position") == list(
        range(60)
    )
    assert collect_sorted_values(parse_feed_entries(long_feed_df), "position") == list(
        range(50)
    )
    dropped_counts = [
        parse_feed_payloads(long_feed_df, limit).first().cut for limit in (50, 70, None)
    ]
    assert dropped_counts == [10, 0, 0]


def test_namespace_prefixed_atom_is_parsed_ignoring_nested_elements(spark):
    source = '<a:source><a:id>feed</a:id><a:title>Feed</a:title><a:category term="x"/></a:source>'
    body = f"""<a:feed xmlns:a="http://www.w3.org/2005/Atom">
        <a:entry>{source}<media:title>Picture</media:title><a:id>1</a:id><a:title>One</a:title>
        <a:published>soon</a:published><a:updated>2025-01-06T01:00:00Z</a:updated></a:entry>
        <a:entry><a:content><title>Page</title><link href="style.css"/></a:content>{source}
        <a:link href="https://a.example/2"/></a:entry></a:feed>"""
    entries_df = parse_any_feed(make_feed_payloads_df(spark, body))
    assert collect_sorted_values(
        entries_df, "guid", "title", "pub_date", "categories", "dialect"
    ) == [
        ("1", "One", datetime(2025, 1, 6, 1), [], "atom"),
        ("https://a.example/2", "", rows.time_at(days=1), [], "atom"),
    ]


def test_rdf_item_uses_about_attribute_as_guid(spark):
    body = """<rdf:RDF><channel><items><rdf:li resource="urn:1"/></items></channel>
        <item rdf:about='urn:1'><link>https://a.example/1</link><dc:date>2025-01-06</dc:date>
        <dc:subject>coins</dc:subject></item></rdf:RDF>"""
    entries_df = parse_any_feed(make_feed_payloads_df(spark, body))
    assert collect_sorted_values(
        entries_df, "guid", "pub_date", "categories", "dialect"
    ) == [("urn:1", datetime(2025, 1, 6), ["coins"], "rdf")]


def test_lenient_parser_recovers_intact_fields_from_malformed_markup(spark):
    body = (
        "<rdf:RDF><!-- <item><title>commented out</title></item> -->"
        '<item rdf:about="x"><title>Fees & taxes&hellip;</title>'
        "<pubDate>Mon, 06 Jan 2025 01:00:00 EST</pubDate>"
        "<description><![CDATA[</item> <script>go()</script>safe]]></description></item>"
        "<item><title>never closed</title>"
        "<item></item>"
        "<item><title>cut off</title><description><![CDATA[in the mid"
    )
    entries_df = parse_any_feed(
        make_feed_payloads_df(
            spark, body, "<html><body>Back shortly</body></html>", None
        )
    )
    assert collect_sorted_values(
        entries_df, "position", "title", "description", "pub_date"
    ) == [
        (0, "Fees & taxes…", " safe", datetime(2025, 1, 6, 6)),
        (1, "never closed", "", rows.time_at(days=1)),
        (3, "cut off", "", rows.time_at(days=1)),
    ]


def test_staging_preserves_numeric_literals(spark):
    json_text = '{"symbol": 1.50, "open": 1.2345678901212345678e11, "close": "0.123456785", "low": null}'
    staged_df = get_accepted_rows(unpack_json_texts(spark, schemas.CANDLES, json_text))
    assert collect_sorted_values(
        staged_df, "symbol", "open_price", "close_price", "low_price", "volume"
    ) == [("1.50", Decimal("123456789012.12345678"), Decimal("0.12345679"), None, None)]


def test_staging_reports_every_invalid_field(spark):
    json_texts = (
        '{"open": "", "volume": 1e12, "number_of_trades": 1.5, "interval": []}',
        "[]",
        "{}",
    )
    unpacked_df = unpack_json_texts(spark, schemas.CANDLES, *json_texts)
    assert collect_sorted_values(
        get_rejected_envelopes(unpacked_df, "raw_candles"), "id", "field_name"
    ) == [
        *(("0", field) for field in ("interval", "number_of_trades", "open", "volume")),
        ("1", "$"),
    ]
    assert collect_sorted_values(get_accepted_rows(unpacked_df), "candle_id") == ["2"]


def test_staging_distinguishes_nested_values_from_json_like_strings(spark):
    json_texts = ('{"title": "[1]", "categories": ["a", 1.0, null]}', '{"title": [1]}')
    staged_df = get_accepted_rows(
        unpack_json_texts(spark, schemas.ARTICLES, *json_texts)
    )
    assert collect_sorted_values(staged_df, "title", "categories") == [
        ("[1]", ["a", "1.0", None])
    ]
