"""Test ingestion queries that SQL cannot fully express against Python reference implementations."""

import json
from collections import Counter

from tests.support import by_hand
from tests.support.by_hand import expected_envelope_content, parse_envelope, omit_keys
from tests.support.compare import (
    assert_same_rows,
    parametrize_queries,
    collect_dicts,
    run_reference_sql,
)
from tests.support.rows import NOW, read_snapshot_rows
from tickwire.ingest import queries
from tickwire.ingest.kinds import ARTICLES, CANDLES, RECORD_TYPES

POLL_ORDER = ("fetched_at", "payload_id", "position")


def assert_new_ids(documents, snapshot, table_name):
    ids = {document["doc_id"] for document in documents}
    unavailable_ids = {
        None,
        "",
        *(document["doc_id"] for document in read_snapshot_rows(snapshot, table_name)),
    }
    assert len(ids - unavailable_ids) == len(documents)


@parametrize_queries("parse_feed_entries")
def test_parse_feed_entries(snapshot, result):
    assert_same_rows(result, by_hand.expected_feed_entries(snapshot))


def test_salvage_broken_feeds(spark, snapshot, caplog):
    expected = by_hand.expected_salvaged_entries(snapshot)
    assert_same_rows(queries.salvage_broken_feeds(spark, snapshot), expected)
    assert ("feeds are malformed" in caplog.text) == bool(expected)


def test_parse_any_feed_returns_superset_of_strict_parsers(spark, sample):
    strict_entries = by_hand.expected_feed_entries(
        sample
    ) + by_hand.expected_salvaged_entries(sample)
    lenient_entries = collect_dicts(queries.parse_any_feed(spark, sample))
    entries_by_key = {
        (e["table_name"], e["payload_id"], e["position"]): e for e in lenient_entries
    }
    matched_entries = [
        entries_by_key["feed_payloads", e["payload_id"], e["position"]]
        for e in strict_entries
    ]
    assert_same_rows(
        [omit_keys(entry, "table_name", "dialect") for entry in matched_entries],
        strict_entries,
    )
    assert {entry["dialect"] for entry in lenient_entries} == {"rss", "rdf", "atom"}


@parametrize_queries("collect_candles")
def test_collect_candles(snapshot, result):
    expected = run_reference_sql(snapshot, "new_candle_documents")
    assert_same_rows([omit_keys(row, "doc_id") for row in result], expected)
    assert_new_ids(result, snapshot, "candle_docs")


@parametrize_queries("collect_articles")
def test_collect_articles(snapshot, result):
    expected = [
        omit_keys(row, "payload_id")
        for row in by_hand.expected_new_articles(snapshot, *POLL_ORDER)
    ]
    assert_same_rows([omit_keys(row, "doc_id") for row in result], expected)
    assert_new_ids(result, snapshot, "article_docs")


@parametrize_queries("stream_collect_articles")
def test_stream_collect_articles(snapshot, result):
    expected = by_hand.expected_new_articles(snapshot, "payload_id", "position")
    assert_same_rows(result, expected)


@parametrize_queries("ingest_summary")
def test_ingest_summary(snapshot, result):
    records = {"candles": run_reference_sql(snapshot, "decode_candles")}
    records["articles"] = by_hand.expected_feed_entries(snapshot)
    expected = []
    for record_type in RECORD_TYPES:
        stored_documents = read_snapshot_rows(snapshot, record_type.documents)
        seen_keys = {
            tuple(document[name] for name in record_type.record_key)
            for document in stored_documents
        }
        fetched, added = Counter(), Counter()
        for record in sorted(
            records[record_type.name], key=lambda row: [row[n] for n in POLL_ORDER]
        ):
            key = tuple(record[name] for name in record_type.record_key)
            fetched[record["payload_id"]] += 1
            added[record["payload_id"]] += key not in seen_keys
            seen_keys.add(key)
        for payload in by_hand.read_distinct_payloads(snapshot, record_type.payloads):
            payload_id = payload["payload_id"]
            is_empty = (
                payload["body"] == "[]" or by_hand.parse_channel(payload) is not None
            )
            status = "accepted" if fetched[payload_id] or is_empty else "bad_body"
            expected.append(
                {
                    "kind": record_type.name,
                    "payload_id": payload_id,
                    "status": status if payload["http_status"] == 200 else "http_error",
                    "fetched": fetched[payload_id],
                    "added": added[payload_id],
                    "skipped": fetched[payload_id] - added[payload_id],
                }
            )
    assert_same_rows(result, expected)


@parametrize_queries("append_documents")
def test_append_documents(snapshot, result):
    ids_by_seq_no = {document["seq_no"]: document["doc_id"] for document in result}
    expected = [
        document
        | {
            "doc_id": document["doc_id"] or ids_by_seq_no[document["seq_no"]],
            "id_assigned": not document["doc_id"],
            "created_at": document["created_at"] or NOW,
        }
        for document in read_snapshot_rows(snapshot, "article_docs")
    ]
    assert_same_rows(result, expected)
    assert_new_ids(
        [row for row in result if row["id_assigned"]], snapshot, "article_docs"
    )


@parametrize_queries("load_raw_candles", "load_raw_articles")
def test_loaded_envelopes_match_source_documents(snapshot, query, result):
    record_type, projected_columns = {
        "load_raw_candles": (CANDLES, ("symbol", "close_time", "volume")),
        "load_raw_articles": (ARTICLES, ("title", "categories", "created_at")),
    }[query]
    documents = by_hand.expected_unloaded_documents(
        snapshot, record_type.documents, record_type.raw, max
    )
    assert_same_rows(
        [omit_keys(row, "data") for row in result],
        (
            {"id": d["doc_id"], "process_at": NOW}
            | {n: d[n] for n in projected_columns}
            for d in documents
        ),
    )
    contents = {row["id"]: parse_envelope(row["data"]) for row in result}
    assert contents == {
        document["doc_id"]: expected_envelope_content(document)
        for document in documents
    }


@parametrize_queries("stream_load_raw")
def test_stream_load_raw(snapshot, result):
    expected = {
        (
            record_type.raw,
            document["doc_id"],
            document["seq_no"],
        ): expected_envelope_content(document)
        for record_type in RECORD_TYPES
        for document in by_hand.expected_unloaded_documents(
            snapshot, record_type.documents, record_type.raw, min
        )
    }
    assert len(result) == len(expected)
    for row in result:
        assert (
            parse_envelope(row["data"])
            == expected[row["table_name"], row["id"], row["seq_no"]]
        )
        assert row["process_at"] is not None


@parametrize_queries("upsert_raw_articles")
def test_upsert_raw_articles(snapshot, result):
    existing = {row["id"]: row for row in read_snapshot_rows(snapshot, "raw_articles")}
    rows_with_id = (
        row for row in read_snapshot_rows(snapshot, "article_docs") if row["doc_id"]
    )
    batch = {
        row["doc_id"]: row
        for row in by_hand.deduplicate_rows(rows_with_id, "doc_id", max, ["seq_no"])
    }

    assert sorted(row["id"] for row in result) == sorted(existing | batch)
    for row in result:
        assert row["title"] == extract_title(row["data"])
        if row["id"] in batch:
            assert row["outcome"] == (
                "updated" if row["id"] in existing else "inserted"
            )
            assert row["process_at"] == NOW
            assert parse_envelope(row["data"]) == expected_envelope_content(
                batch[row["id"]]
            )
        else:
            assert omit_keys(row, "title") == existing[row["id"]] | {"outcome": "kept"}


def extract_title(data):
    try:
        title = json.loads(data)["title"]
    except (ValueError, TypeError, KeyError):
        return None
    return title if isinstance(title, str) else None


@parametrize_queries("staging_rejects")
def test_staging_rejects(snapshot, result):
    expected = run_reference_sql(snapshot, "envelope_faults")
    assert_same_rows([omit_keys(row, "reason") for row in result], expected)
    assert all(row["reason"] for row in result)
