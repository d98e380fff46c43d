"""Tests for the corpus queries and pipeline on a realistic snapshot and on empty tables."""

import zlib
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, collect_sorted_rows, documents
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.rows import read_snapshot_rows
from tickwire import definitions
from tickwire.llm import queries
from tickwire.llm.__main__ import main
from tickwire.session import map_concurrently

SCORE_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
EXPECTED_SCHEMAS = {
    queries.exact_duplicate_documents: (
        "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"
    ),
    queries.toxicity_scores: SCORE_SCHEMA,
    queries.packed_sequences: (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint,"
        " sequence_id bigint, offset bigint"
    ),
    queries.token_round_trip: (
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    ),
    queries.archived_pages: (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string,"
        " refers_to bigint"
    ),
    queries.backoff_scores: (
        "doc_id bigint, n_words bigint, unknown_words bigint, log10_score double, perplexity double"
    ),
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.quality_scores: SCORE_SCHEMA,
    queries.near_duplicate_embeddings: (
        "vec_id bigint, n_links bigint, component_id bigint, kept boolean, audited_recall double"
    ),
    queries.near_duplicate_documents: (
        "doc_id bigint, fingerprint string, component_id bigint, kept boolean"
    ),
}


@pytest.fixture(scope="module")
def no_corpus(sample, tmp_path_factory):
    snapshot_dir = tmp_path_factory.mktemp("no_corpus")
    for table in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(f"{sample}/{table}.parquet")
        pq.write_table(schema.empty_table(), snapshot_dir / f"{table}.parquet")
    return str(snapshot_dir)


def test_empty_input_returns_no_rows_with_expected_schema(spark, no_corpus):
    def get_schema_and_rows(query):
        result = query(spark, no_corpus)
        return ", ".join(map(" ".join, result.dtypes)), result.collect()

    assert map_concurrently(spark, get_schema_and_rows, EXPECTED_SCHEMAS) == [
        (schema, []) for schema in EXPECTED_SCHEMAS.values()
    ]


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_documents, queries.backoff_scores]
)
def test_query_matches_reference_sql(spark, sample, query):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
        result = conn.sql(definitions.statement(query.__name__))
        expected = [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
    assert_same_rows(query(spark, sample), expected)


@pytest.mark.parametrize(
    ("query", "table", "truth", "guess", "fold", "accuracy"),
    [
        (queries.toxicity_scores, "labels", "toxic", "predicted", (5, 0), 0.95),
        (queries.document_languages, "documents", "lang", "lang_pred", (5, 0), 0.99),
        (queries.quality_scores, "labels", "quality", "predicted", (4, 2), 0.97),
    ],
)
def test_held_out_accuracy(spark, sample, query, table, truth, guess, fold, accuracy):
    labels_by_id = {
        row["doc_id"]: row[truth] for row in read_snapshot_rows(sample, table)
    }
    result = collect_dicts(query(spark, sample))
    assert len(result) == len(read_snapshot_rows(sample, "documents"))
    for row in result:
        assert row["held_out"] == (
            zlib.crc32(b"%d" % row["doc_id"]) % fold[0] == fold[1]
        )
    held_out_rows = [
        row for row in result if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    assert sum(
        row[guess] == labels_by_id[row["doc_id"]] for row in held_out_rows
    ) >= accuracy * len(held_out_rows)


def test_cli_writes_round_trip_digests_for_every_document(
    spark, library, sample, tmp_path
):
    main(["token_round_trip", sample, str(tmp_path / "tokens")], spark)
    expected = []
    for row in read_snapshot_rows(sample, "documents"):
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        expected.append(
            (row["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "tokens"))
    ) == collect_sorted_rows(expected)


def test_each_filter_stage_returns_subset_of_its_input(spark, sample, tmp_path):
    packed_df = corpus_pipeline.run(spark, sample, str(tmp_path))
    stage_rows = [read_snapshot_rows(sample, "documents")]
    stage_rows += [
        pq.read_table(tmp_path / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    raw, known_language, non_toxic, exact_deduped, near_deduped = (
        {tuple(r.items()) for r in rows} for rows in stage_rows
    )
    assert raw >= known_language > non_toxic > exact_deduped > near_deduped
    assert len(known_language) >= 0.99 * len(raw)
    assert sorted(row["text"] for row in stage_rows[3]) == sorted(
        {row["text"] for row in stage_rows[2]}
    )
    assert {row.doc_id for row in packed_df.collect()} == {
        row["doc_id"] for row in stage_rows[4]
    }


def test_stages_handle_edge_cases_and_empty_input(spark, sample):
    non_toxic_id = next(
        row["doc_id"]
        for row in read_snapshot_rows(sample, "labels")
        if not row["toxic"]
    )
    (text,) = (
        row["text"]
        for row in read_snapshot_rows(sample, "documents")
        if row["doc_id"] == non_toxic_id
    )
    docs = documents(spark, [*EDGE_CASE_ROWS, (8, text)])

    def get_output_ids(stage):
        assert stage(spark, docs.limit(0), sample).collect() == []
        result = stage(spark, docs, sample)
        assert result.columns == docs.columns or stage is corpus_pipeline.pack
        return [row[0] for row in collect_sorted_rows(result.select("doc_id"))]

    stages = [stage for _, stage in corpus_pipeline.STAGES]
    known_language, non_toxic, exact_deduped, near_deduped, packed = map_concurrently(
        spark, get_output_ids, stages
    )
    assert 8 in known_language and not {1, 2, 3} & set(known_language)
    assert set(non_toxic) >= {None, -6, 1, 2, 3, 4, 5, 8} and non_toxic.count(4) == 2
    assert exact_deduped == [-6, 2, 3, 5, 5, 7, 8, None]
    assert near_deduped == [-6, 4, 5, 7, 8, None, None]
    assert set(packed) == {None, -6, 1, 2, 3, 4, 5, 7, 8} and packed.count(4) == 2


def test_filters_keep_all_rows_without_training_data(spark, no_corpus):
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.drop_toxic):
        assert stage(spark, documents(spark, EDGE_CASE_ROWS), no_corpus).count() == len(
            EDGE_CASE_ROWS
        )
