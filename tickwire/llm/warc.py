"""Read and write web pages as WARC archives compressed with a shared Zstandard dictionary.

Pages are small and similar, so per-record compression is ineffective without a shared dictionary.
The dictionary is trained on a bounded sample of the records. Payloads are deduplicated: each is
stored once in a response record, and other pages with that payload become revisit records that
refer to it.

Each task attempt writes files with unique names, and Spark commits an index of the records from
successful attempts. Readers use the index, so orphaned files from a lost executor are never read.
"""

import base64
import hashlib
import re
from collections.abc import Iterator
from contextlib import closing
from datetime import datetime
from itertools import chain, islice
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from tickwire.llm.sampling import sample_by_hash
from tickwire.llm.warc_files import (
    ArchiveWriter,
    Record,
    read_records,
    train_dictionary,
)
from tickwire.operators.groups import SaltedGroups
from tickwire.operators.keys import fits_broadcast
from tickwire.schemas import LONG, TEXT, columns
from tickwire.session import get_shuffle_partitions
from tickwire.sources import files
from tickwire.sources.scratch import checkpoint_dataframe
from tickwire.sources.shipping import distribute_package

FILE_BYTES = 1 << 30
DICTIONARY_SAMPLE_RECORDS = 1000
DICTIONARY_SAMPLE_BYTES = 32 << 10

INDEX_SCHEMA = columns(page_id=LONG, url=TEXT, file=TEXT, offset=LONG, length=LONG)
RECORDS_SCHEMA = columns(
    page_id=LONG,
    url=TEXT,
    record_type=TEXT,
    record_id=TEXT,
    date=TEXT,
    payload=BinaryType(),
    payload_bytes=LONG,
    payload_digest=TEXT,
    refers_to=LONG,
    refers_to_record=TEXT,
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\ncontent-length: *(\d+)", re.IGNORECASE)
_UNSAFE_FIELD_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_RECORDS_PER_BATCH = 256


def write_archives(
    pages: DataFrame,
    location: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Returns the index, with each record's file, offset and length. The payload is the HTML in UTF-8,
    or empty if it is null. Among identical payloads of at least ``min_revisit_bytes``, the page
    with the highest id becomes a response record and the others become revisit records. Null ids
    sort first, and rows that tie for the highest id are all responses. A missing URL is written as
    ``about:blank``; spaces and control characters in a URL are percent-encoded. Empty input
    produces an empty index and no archive files.
    """
    spark = pages.sparkSession
    distribute_package(spark)
    location, date = (
        files.qualify_path(spark, location),
        f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
    )
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    dictionary = _train_dictionary_on_sample(pages, date)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _write_files(_rows(batches), location, dictionary, date, file_bytes)
        return _to_record_batches(entries, INDEX_SCHEMA)

    index = _mark_revisits(pages, min_revisit_bytes).mapInArrow(
        write_partition, INDEX_SCHEMA
    )
    index.write.parquet(f"{location}/index")
    return read_index(spark, location)


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read the index that locates each page's record. ``file`` is relative to ``location``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{location}/index")


def read_archives(
    spark: SparkSession, location: str, with_payloads: bool = True
) -> DataFrame:
    """Parse every record in a directory's archives into a row of ``RECORDS_SCHEMA``.

    Validates each response's payload against its digest and each file's record count against the
    index. A revisit record has no payload, but reports the size and digest of the one it refers to.
    """
    distribute_package(spark)
    location = files.qualify_path(spark, location)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for entry in _rows(batches):
            num_records = 0
            for num_records, record in enumerate(
                read_records(f"{location}/{entry['file']}"), 1
            ):
                yield _parse_record(record, with_payloads)
            if num_records != entry["count"]:
                raise ValueError(
                    f"{entry['file']} holds {num_records} of its {entry['count']} records"
                )

    counts_by_file = read_index(spark, location).groupBy("file").count()
    return counts_by_file.repartition(get_shuffle_partitions(spark)).mapInArrow(
        lambda batches: _to_record_batches(parse_files(batches), RECORDS_SCHEMA),
        RECORDS_SCHEMA,
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column with the id and URL of the page that each revisit refers to.

    If the duplicate digests are small enough to broadcast, no payload is shuffled. Otherwise a
    salted join is used.
    """
    hashed_pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    groups = SaltedGroups(hashed_pages, ["content"], "page_id")
    aggregates = F.max(F.struct("page_id", "url")).alias("latest"), F.count("*").alias(
        "copies"
    )
    duplicate_digests = checkpoint_dataframe(
        groups.summary(*aggregates).where(F.col("copies") > 1)
    )
    originals = duplicate_digests.select("content", "latest")
    if fits_broadcast(originals):
        joined = hashed_pages.join(F.broadcast(originals), "content", "left")
    else:
        joined = groups.attach(duplicate_digests)
    is_not_original = ~F.col("page_id").eqNullSafe(F.col("latest.page_id"))
    is_revisit = is_not_original & (F.length("payload") >= min_revisit_bytes)
    return joined.select(
        *pages.columns, F.when(is_revisit, F.col("latest")).alias("original")
    )


def _train_dictionary_on_sample(pages: DataFrame, date: str) -> bytes:
    """Train the dictionary on a bounded sample of payload prefixes, which contain the markup."""
    truncated_pages = pages.withColumn(
        "payload", F.substring("payload", 1, DICTIONARY_SAMPLE_BYTES)
    )
    sample = sample_by_hash(
        truncated_pages, "page_id", DICTIONARY_SAMPLE_RECORDS
    ).toArrow()
    return train_dictionary([_build_record(page, date) for page in sample.to_pylist()])


def _write_files(
    pages: Iterator[dict], location: str, dictionary: bytes, date: str, file_bytes: int
) -> Iterator[dict]:
    for first_page in pages:
        file_name = f"{uuid4().hex}.warc.zst"
        with closing(ArchiveWriter(f"{location}/{file_name}", dictionary)) as writer:
            for page in chain([first_page], pages):
                entry = (
                    page["page_id"],
                    page["url"],
                    file_name,
                    *writer.write(_build_record(page, date)),
                )
                yield dict(zip(INDEX_SCHEMA.names, entry, strict=True))
                if writer.size >= file_bytes:
                    break


def _build_record(page: dict, date: str) -> Record:
    payload = page["payload"]
    original = page.get("original")
    digest = _compute_payload_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if not original:
        return Record(fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _format_target_uri(original),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return Record(fields | revisit_fields, _HTTP_HEADER_TEMPLATE % len(payload))


def _parse_record(record: Record, with_payload: bool) -> dict:
    fields = record.fields
    http_headers, _, payload = record.block.partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    is_response = fields["warc-type"] == "response"
    if is_response and _compute_payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "payload": payload if is_response and with_payload else None,
        "payload_bytes": (
            len(payload)
            if is_response
            else int(_CONTENT_LENGTH_PATTERN.search(http_headers)[1])
        ),
        "payload_digest": digest,
        "refers_to": None if is_response else int(fields["refers-to-page-id"]),
        "refers_to_record": fields.get("warc-refers-to"),
    }


def _compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _make_record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic id, so a revisit can derive the id of a response written elsewhere."""
    name = f"{page['page_id']} {page['url']} {digest} {date}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _format_target_uri(page: dict) -> str:
    return _UNSAFE_FIELD_PATTERN.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _RECORDS_PER_BATCH):
            yield from batch.slice(start, _RECORDS_PER_BATCH).to_pylist()


def _to_record_batches(
    rows: Iterator[dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(schema)
    while batch_rows := list(islice(rows, _RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)
