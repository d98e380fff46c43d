"""Test each Table write mode, including the table state after failed or repeated writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_values
from tests.support.rows import time_at, make_df
from tickwire.schemas import INT, TEXT, TIMESTAMP, columns
from tickwire.sources import files
from tickwire.sources.table import ReaderOffset, Table

SCHEMA = columns(key=TEXT, value=INT, time=TIMESTAMP)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table é"), SCHEMA, dated_by=["time"])


@pytest.fixture
def batch(spark):
    def make_batch(*pairs):
        rows = (
            {"key": key, "value": value, "time": time_at(days=value)}
            for key, value in pairs
        )
        return make_df(spark, SCHEMA, rows)

    return make_batch


def content(table):
    return collect_sorted_values(table.read(), "key", "value")


def test_missing_table_reads_as_empty_without_being_created(table, tmp_path):
    assert content(table) == []
    assert table.read().dtypes == [
        ("key", "string"),
        ("value", "int"),
        ("time", "timestamp_ntz"),
    ]
    assert table.highest("time") is None
    assert list(tmp_path.iterdir()) == []


def test_append_keeps_duplicates_and_replace_overwrites_all_rows(table, batch):
    table.append(batch(("a", 1)))
    table.append(batch(("a", 1)))
    previous_df = table.read()
    table.replace(previous_df.withColumn("value", F.lit(2)).limit(1))
    assert content(table) == [("a", 2)]
    assert collect_sorted_values(previous_df, "key", "value") == [("a", 1), ("a", 1)]


@pytest.mark.usefixtures("either_join")
def test_delete_insert_replaces_by_key_and_keeps_duplicate_keys_in_batch(table, batch):
    table.append(batch(("a", 1), ("b", 1), ("b", 0), (None, 1)))
    table.delete_insert(batch(("b", 2), ("b", 3), ("c", 1), (None, 2)), ["key"])
    assert content(table) == [
        (None, 1),
        (None, 2),
        ("a", 1),
        ("b", 2),
        ("b", 3),
        ("c", 1),
    ]


def test_delete_insert_rewrites_only_files_with_matching_keys(table, batch):
    table.append(
        batch(("a", 1), ("b", 1), ("c", 1), ("d", 1)).repartitionByRange(2, "key")
    )
    table.append(batch(("e", 1)).coalesce(1))
    files_before = set(table.read().inputFiles())
    table.delete_insert(batch(("a", 2)), ["key"])
    assert len(files_before - set(table.read().inputFiles())) == 1
    table.delete_insert(batch(("c", 2)), ["key"])
    assert content(table) == [("a", 2), ("b", 1), ("c", 2), ("d", 1), ("e", 1)]


def test_create_from_existing_data_does_not_copy_or_modify_source(
    table, batch, tmp_path
):
    source_dir = tmp_path / "source"
    batch(("a", 1), ("b", 1)).write.parquet(str(source_dir))
    original_files = {path: path.read_bytes() for path in source_dir.iterdir()}
    table.create(starting_from=str(source_dir))
    assert not (tmp_path / "a table é" / "data").exists()

    table.delete_insert(batch(("a", 2)), ["key"])
    table.create(starting_from=str(source_dir))
    assert content(table) == [("a", 2), ("b", 1)]
    assert {path: path.read_bytes() for path in source_dir.iterdir()} == original_files


@pytest.mark.parametrize(("column", "is_copied"), [("day", False), ("key", True)])
def test_partitioned_source_is_copied_only_if_files_lack_a_schema_column(
    table, batch, tmp_path, column, is_copied
):
    source_df = batch(("a", 1), ("b", 2)).withColumn("day", F.to_date("time"))
    source_df.write.partitionBy(column).parquet(str(tmp_path / "source"))
    table.create(starting_from=str(tmp_path / "source"))
    assert (tmp_path / "a table é" / "data").exists() == is_copied
    table.delete_insert(batch(("a", 3)), ["key"])
    assert content(table) == [("a", 3), ("b", 2)]
    assert len(table.unlisted_files()) >= is_copied
    assert not any("/source/" in path for path in table.unlisted_files())


def test_high_water_mark_comes_from_commit_metadata_and_reflects_deletes(
    table, batch, monkeypatch
):
    table.append(batch(("a", 5), ("b", 1)))
    table.append(batch(("c", 3)))
    with monkeypatch.context() as patch:
        patch.delattr(Table, "_scan")
        assert table.highest("time") == time_at(days=5)
    table.delete_insert(batch(("a", 2)), ["key"])
    assert table.highest("time") == time_at(days=3)
    table.replace(batch())
    assert table.highest("time") is None


def test_incremental_read_skips_older_files(table, batch):
    for start_day in range(0, 100, 10):
        table.append(
            batch(*((f"day {day}", day) for day in range(start_day, start_day + 10)))
        )
    appended_df = table.append(batch(("new", 100), ("late", 7)))
    assert table.version().number == 11
    assert (
        table.since("time", time_at(days=100)).inputFiles() == appended_df.inputFiles()
    )
    assert collect_sorted_values(
        table.since("time", time_at(days=55)), "value"
    ) == list(range(55, 101))


def test_compaction_merges_only_small_files(table, batch):
    table.append(batch(*((f"key {index}", index) for index in range(2000))).coalesce(1))
    (large_file,) = table.read().inputFiles()
    for offset in range(3):
        table.append(batch(("a", 1)), ReaderOffset("stream", offset))
    rows_before = content(table)
    table.compact(small_bytes=10_000)
    assert content(table) == rows_before
    assert (
        large_file in table.read().inputFiles() and len(table.read().inputFiles()) == 2
    )
    assert table.has_reached(ReaderOffset("stream", 2))


def test_writing_empty_batch_is_noop(table, batch, tmp_path):
    table.append(batch(("a", 1)))
    paths_before = sorted(tmp_path.rglob("*"))
    table.append(batch())
    table.append(table.unseen(batch(("a", 2)), ["key"]))
    table.delete_insert(batch(), ["key"])
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_failed_write_leaves_table_unchanged(table, batch):
    table.append(batch(("a", 1)))
    failing_col = F.when(F.col("key") == "b", F.raise_error("lost")).otherwise(
        F.col("value")
    )
    with pytest.raises(PySparkException):
        table.delete_insert(
            batch(("a", 2), ("b", 2)).withColumn("value", failing_col), ["key"]
        )
    assert content(table) == [("a", 1)]


def test_reader_offsets_are_committed_with_data(table, batch):
    table.append(batch(("a", 1)), ReaderOffset("stream", 0))
    table.replace(batch(("a", 2)))
    assert table.has_reached(ReaderOffset("stream", 0))
    assert not table.has_reached(ReaderOffset("stream", 1))
    assert not table.has_reached(ReaderOffset("another", 0))


def test_incremental_reads_by_version_timestamp_and_high_water_mark(
    spark, table, batch, tmp_path
):
    table.append(batch(("a", 1), ("b", 2)))
    table.append(
        batch(("c", 3)).unionByName(make_df(spark, SCHEMA, [{"key": "undated"}]))
    )
    assert collect_sorted_values(table.appended_since(1), "key") == ["c", "undated"]
    assert collect_sorted_values(table.since("time", time_at(days=2)), "key") == [
        "b",
        "c",
    ]

    target_table = Table(spark, str(tmp_path / "target"), SCHEMA)
    assert table.newer_than(target_table, "time").count() == 4
    target_table.append(batch(("x", 2)))
    assert collect_sorted_values(table.newer_than(target_table, "time"), "key") == ["c"]


def test_incremental_read_skips_older_row_groups(table, batch):
    table.append(batch(("a", 1), ("b", 2)))
    table.append(batch(("c", 9)))
    recent_df = table.since("time", time_at(days=5))
    recent_df.collect()
    scan = recent_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().get("numOutputRows").get().value() == 1


def test_two_writers_cannot_commit_same_version(spark, tmp_path):
    commit_path = str(tmp_path / "000000000001.json")
    files.create_text(spark, commit_path, "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, commit_path, "second")
    assert Path(commit_path).read_text() == "first"
