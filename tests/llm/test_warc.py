"""Tests for WARC file layout, round trips and corrupt files. All pages are synthetic."""

import base64
import hashlib
import struct
from random import Random

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.support import (
    collect_sorted_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import NOW
from tickwire.llm.warc import read_archives, write_archives
from tickwire.llm.warc_files import read_records
from tickwire.operators.frames import from_values
from tickwire.schemas import LONG, TEXT, columns

PAGE_TEMPLATE = f"<html><nav>{generate_text(Random(0), 300)}</nav><p>%s</p></html>"
SITE_PAGES = [
    (n, f"https://site.example/{n}", PAGE_TEMPLATE % generate_text(Random(n), 20))
    for n in range(100, 400)
]


def make_pages_df(spark, rows):
    schema = columns(page_id=LONG, url=TEXT, html=TEXT)
    return with_conflicting_columns(from_values(spark, rows, schema))


def test_pages_round_trip_as_response_or_revisit_records(spark, tmp_path, either_join):
    edge_cases = [
        (1, None, None),
        (2, "", ""),
        (3, "https://a.example/\r\nWARC-Type: forged", "é\r\n\r\nWARC/1.1\r\n\0"),
        (4, "https://a.example/long", "<p>long</p>" * 300_000),
        *[(5, "https://a.example/twice", "repeated")] * 2,
        (None, "https://a.example/é", "repeated"),
        *((n, f"https://mirror.example/{n}", SITE_PAGES[0][2]) for n in range(10, 60)),
    ]
    rows, expected = edge_cases + SITE_PAGES, []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            n
            for n, _, other_html in rows
            if (other_html or "") == (html or "") and n is not None
        )
        record_fields = (
            ("response", None, payload)
            if page_id == canonical_id
            else ("revisit", canonical_id, None)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *record_fields))

    location = str(tmp_path / "my archives é")
    write_archives(make_pages_df(spark, rows), location, NOW)
    records = read_archives(spark, location).collect()
    column_names = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert collect_sorted_rows(
        [record[name] for name in column_names] for record in records
    ) == collect_sorted_rows(expected)
    response_page_ids = {
        r.record_id: r.page_id for r in records if r.record_type == "response"
    }
    assert all(
        response_page_ids.get(r.refers_to_record) == r.refers_to for r in records
    )


def test_file_contains_dictionary_then_one_zstd_frame_per_record(spark, tmp_path):
    index = (
        write_archives(make_pages_df(spark, SITE_PAGES), str(tmp_path), NOW)
        .orderBy("offset")
        .collect()
    )
    entries = [entry for entry in index if entry.file == index[0].file]
    content = (tmp_path / entries[0].file).read_bytes()
    magic, dictionary_size = struct.unpack_from("<II", content)
    assert (magic, 8 + dictionary_size) == (0x184D2A5D, entries[0].offset)
    assert 8 + dictionary_size + sum(entry.length for entry in entries) == len(content)

    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + dictionary_size])
    for entry in entries:
        frame = content[entry.offset : entry.offset + entry.length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            b"</html>\r\n\r\n"
        )
        assert entry.length < len(zstandard.compress(record)) / 3
    last_record = next(
        read_records(f"file:{tmp_path}/{entries[-1].file}", entries[-1].offset)
    )
    assert last_record.fields["warc-target-uri"] == entries[-1].url


def test_small_payloads_skip_deduplication_and_files_roll_over_at_size_limit(
    spark, tmp_path
):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    write_archives(
        make_pages_df(spark, rows),
        str(tmp_path),
        NOW,
        min_revisit_bytes=4,
        file_bytes=1,
    )
    assert len(list(tmp_path.glob("*.warc.zst"))) == 4
    (tmp_path / "of a lost task.warc.zst").write_bytes(b"half written")
    records_df = read_archives(spark, str(tmp_path)).select("page_id", "refers_to")
    assert collect_sorted_rows(records_df) == [(1, None), (2, None), (3, 4), (4, None)]


def test_reading_truncated_file_raises(spark, tmp_path):
    entry = write_archives(
        make_pages_df(spark, SITE_PAGES[:3]), str(tmp_path), NOW
    ).first()
    path = tmp_path / entry.file
    path.write_bytes(path.read_bytes()[: entry.offset + 20])
    with pytest.raises(PythonException, match="of its . records"):
        read_archives(spark, str(tmp_path)).collect()
