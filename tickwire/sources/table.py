"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a directory it is reading from, and a job that fails during an overwrite or
append leaves partial output. Each write therefore goes to a new directory and is then committed by
creating a small, numbered JSON manifest that lists the table's paths. Readers use the latest
manifest. Each table supports one writer at a time, and committed files are never deleted.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date, datetime
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwire.functions.times import EPOCH, literal, to_naive_utc
from tickwire.operators.frames import create_empty_df
from tickwire.operators.keys import KeySet
from tickwire.schemas import DATE, TIMESTAMP, columns, concat_schemas
from tickwire.sources import files
from tickwire.sources.scratch import cached

SMALL_FILE_BYTES = 16 << 20

HighWaterMark = date | datetime | int | None

_HIGH_WATER_PARSERS = {DATE: date.fromisoformat, TIMESTAMP: datetime.fromisoformat}


class ReaderOffset(NamedTuple):
    """A reader's position in its input, committed atomically with the rows it wrote."""

    reader: str
    position: int | None


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version. Version 0 represents a table that does not exist yet.

    ``high_water`` maps each column whose maximum is known to that value, serialized as a string.
    """

    number: int = 0
    paths: list[str] = field(default_factory=list)
    marks: dict[str, int | None] = field(default_factory=dict)
    high_water: dict[str, str | None] = field(default_factory=dict)


class _UncommittedBatch(NamedTuple):
    """A written but uncommitted batch: its directory (omitted if empty) and column maximums."""

    paths: list[str]
    highest: dict[str, HighWaterMark]


class Table:
    """A table with a declared schema. A missing table reads as empty and is created on first write.

    ``dated_by`` lists the timestamp columns used for incremental reads. Spark does not push
    ``timestamp_ntz`` filters down to Parquet, so a derived date column is stored for each of them
    to enable predicate pushdown. Commits record high-water marks for the ``dated_by`` and
    ``counted_by`` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        dated_by: Sequence[str] = (),
        counted_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.schema = schema
        self.dated_by = dated_by
        self._tracked = [*dated_by, *counted_by]
        self._last_seen = 0
        self._scanned_highs: dict[int, dict[str, HighWaterMark]] = {}

    def version(self, version_number: int | None = None) -> TableVersion:
        """Return the given version of the table, or the latest by default."""
        version_number = (
            self._newest_number() if version_number is None else version_number
        )
        if version_number == 0:
            return TableVersion()
        return TableVersion(
            **json.loads(
                files.read_text(self.spark, self._version_file(version_number))
            )
        )

    def has_reached(self, offset: ReaderOffset) -> bool:
        """Return True if this offset, or a later one from the same reader, has been committed."""
        committed_offsets = self.version().marks
        return (
            offset.reader in committed_offsets
            and committed_offsets[offset.reader] >= offset.position
        )

    def create(self, starting_from: str | None = None) -> None:
        """Create the table if it does not exist, optionally from existing Parquet data.

        That data is referenced in place and never modified, even if it is partitioned. It is copied
        only when partitioned by one of the table's columns, since its files then lack that column.
        """
        base_version = self.version()
        if base_version.number > 0:
            return
        paths = [files.qualify_path(self.spark, starting_from)] if starting_from else []
        if paths and self._is_partitioned_by_a_column(paths[0]):
            self.append(self.spark.read.schema(self.schema).parquet(*paths))
        else:
            self._commit(base_version, paths, {})

    def read(self) -> DataFrame:
        """Read the current version. Later writes are not visible in the returned DataFrame."""
        return self._scan(self.version().paths)

    def since(self, column: str, start: datetime | None) -> DataFrame:
        """Return rows where ``column`` is at or after ``start``, or all rows if ``start`` is None.

        Paths from a version whose high-water mark is below ``start`` are pruned before listing.
        """
        if start is None:
            return self.read()
        current_version = self.version()
        day_col = _day_column_name(column)
        pruned_paths = set(
            self._version_before(current_version, column, to_naive_utc(start)).paths
        )
        paths = [
            path
            for path in current_version.paths
            if pruned_paths.isdisjoint(_get_path_and_ancestors(path))
        ]
        return (
            self._scan(paths, concat_schemas(self.schema, columns(**{day_col: DATE})))
            .filter(
                F.col(day_col).isNull() | (F.col(day_col) >= literal(start).cast(DATE))
            )
            .filter(F.col(column) >= literal(start))
            .drop(day_col)
        )

    def highest(self, column: str) -> HighWaterMark:
        """Return a column's maximum, or None, as a Python value that can prune later scans."""
        return self._highest(self.version(), column)

    def newer_than(self, target: "Table", column: str = "process_at") -> DataFrame:
        """Return rows strictly after the high-water mark of ``target``, or all if it is empty."""
        high_water = target.highest(column)
        df = self.since(column, high_water)
        return (
            df if high_water is None else df.filter(F.col(column) > literal(high_water))
        )

    def appended_since(self, version_number: int) -> DataFrame:
        """Return the rows added after the given version. Only valid for append-only tables."""
        previous_paths = set(self.version(version_number).paths)
        return self._scan(
            [path for path in self.version().paths if path not in previous_paths]
        )

    def unseen(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the table. The input keys are read more than once."""
        if not self.version().paths:
            return df
        keys = KeySet(df, key_cols)
        time_col = next(
            (column for column in key_cols if column in self.dated_by), None
        )
        return keys.missing_from(
            self.since(time_col, keys.lowest[time_col]) if time_col else self.read()
        )

    def append(self, df: DataFrame, offset: ReaderOffset | None = None) -> DataFrame:
        """Append rows without deduplicating, and return them as stored.

        An empty batch leaves an existing table unchanged.
        """
        base_version = self.version()
        batch = self._write(df)
        if batch.paths or base_version.number == 0:
            self._commit(
                base_version,
                base_version.paths + batch.paths,
                self._raised(base_version, batch),
                offset,
            )
        return self._scan(batch.paths)

    def replace(self, df: DataFrame, offset: ReaderOffset | None = None) -> DataFrame:
        """Overwrite the table and return the new rows as stored."""
        base_version = self.version()
        batch = self._write(df)
        self._commit(base_version, batch.paths, batch.highest, offset)
        return self._scan(batch.paths)

    def delete_insert(
        self, df: DataFrame, key_cols: Sequence[str], offset: ReaderOffset | None = None
    ) -> DataFrame:
        """Upsert by deleting rows whose key is in ``df``, then inserting and returning all of ``df``.

        Only files that contain a matching key are rewritten. Keys containing a null never match.
        """
        base_version = self.version()
        batch = self._write(df)
        if batch.paths or base_version.number == 0:
            retained_paths = self._without_keys(
                base_version.paths, batch.paths, key_cols
            )
            max_values = self._raised(base_version, batch)
            if retained_paths != base_version.paths:
                # The delete may have removed a column's maximum. Keep it only if the column is part
                # of the key or the batch contains that value.
                max_values = {
                    c: v
                    for c, v in max_values.items()
                    if c in key_cols or v == batch.highest[c]
                }
            self._commit(base_version, retained_paths + batch.paths, max_values, offset)
        return self._scan(batch.paths)

    def compact(self, small_bytes: int = SMALL_FILE_BYTES) -> None:
        """Compact files smaller than ``small_bytes`` without changing the table's rows."""
        base_version = self.version()
        if len(base_version.paths) > 1:
            file_sizes_df = self._scan(base_version.paths).select(
                "_metadata.file_path", "_metadata.file_size"
            )
            small_files = _collect_file_paths(
                file_sizes_df.filter(F.col("file_size") < small_bytes)
            )
            if len(small_files) > 1:
                compacted_batch = self._write(
                    self._scan(small_files).hint("rebalance", *self.dated_by[:1])
                )
                paths = (
                    self._without_files(base_version.paths, small_files)
                    + compacted_batch.paths
                )
                self._commit(
                    base_version, paths, self._raised(base_version, compacted_batch)
                )

    def unlisted_files(self) -> list[str]:
        """Return the superseded or uncommitted data files in the table's own directory.

        They are safe to delete once no job is reading or writing the table. External data
        referenced in place is stored elsewhere and is never included.
        """
        data_dir = f"{self.location}/data"
        written_files = self._scan(
            [data_dir] if files.exists(self.spark, data_dir) else []
        ).inputFiles()
        return sorted(
            _uris_to_paths(written_files) - _uris_to_paths(self.read().inputFiles())
        )

    def _version_file(self, version_number: int) -> str:
        return f"{self.location}/versions/{version_number:012d}.json"

    def _newest_number(self) -> int:
        """Find the latest version by exponential search. Numbers have no gaps, so no listing is needed."""
        version_number, step = self._last_seen, 1
        while step:
            if files.exists(self.spark, self._version_file(version_number + step)):
                version_number = version_number + step
                step = 2 * step
            else:
                step //= 2
        self._last_seen = version_number
        return version_number

    def _version_before(
        self, current_version: TableVersion, column: str, start: datetime
    ) -> TableVersion:
        """Return a recent version whose high-water mark is below ``start``, or an empty version."""
        version, step = current_version, 1
        while version.paths:
            if (
                column in version.high_water
                and (self._highest(version, column) or EPOCH) < start
            ):
                break
            version = self.version(max(current_version.number - step, 0))
            step = 2 * step
        return version

    def _highest(self, version: TableVersion, column: str) -> HighWaterMark:
        """Get a column's maximum from the manifest, or scan and cache it for the next commit."""
        if column in version.high_water or not version.paths:
            serialized = version.high_water.get(column)
            return serialized and _HIGH_WATER_PARSERS.get(
                self.schema[column].dataType, int
            )(serialized)
        cached_max_values = self._scanned_highs.setdefault(version.number, {})
        if column not in cached_max_values:
            cached_max_values |= _get_max_values(
                self._scan(version.paths), [column, *self._tracked]
            )
        return cached_max_values[column]

    def _raised(
        self, base_version: TableVersion, batch: _UncommittedBatch
    ) -> dict[str, HighWaterMark]:
        """Return the combined high-water marks of a version and a batch."""
        return {
            column: max(
                {batch_max, self._highest(base_version, column)} - {None}, default=None
            )
            for column, batch_max in batch.highest.items()
        }

    def _is_partitioned_by_a_column(self, directory: str) -> bool:
        if not files.glob_exists(self.spark, f"{directory}/*=*"):
            return False
        paths = _uris_to_paths(self._scan([directory]).inputFiles())
        relative_paths = (path.removeprefix(directory) for path in paths)
        return any(
            f"/{name}=" in path for path in relative_paths for name in self.schema.names
        )

    def _without_keys(
        self, paths: list[str], batch_paths: list[str], key_cols: Sequence[str]
    ) -> list[str]:
        """Rewrite files to drop rows whose key is in ``batch_paths``; return the updated paths."""
        if not paths:
            return []
        batch_keys = KeySet(self._scan(batch_paths), key_cols)
        existing_df = self._scan(paths).select(*key_cols, "_metadata.file_path")
        with cached(batch_keys.find_in(existing_df)) as matched_df:
            affected_files = _collect_file_paths(matched_df)
            if not affected_files:
                return paths
            # Even a large batch usually replaces few rows, so their keys can still be broadcast.
            keys_to_delete = (
                batch_keys if batch_keys.is_small else KeySet(matched_df, key_cols)
            )
            rewritten_batch = self._write(
                keys_to_delete.remove_from(self._scan(affected_files))
            )
        return self._without_files(paths, affected_files) + rewritten_batch.paths

    def _without_files(self, paths: list[str], excluded_files: list[str]) -> list[str]:
        """Exclude files from ``paths``, expanding affected directories to their remaining files."""
        affected_paths = set(paths) & {
            path for file in excluded_files for path in _get_path_and_ancestors(file)
        }
        remaining_files = _uris_to_paths(
            self._scan(sorted(affected_paths)).inputFiles()
        ) - set(excluded_files)
        return sorted((set(paths) - affected_paths) | remaining_files)

    def _scan(
        self, paths: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _write(self, df: DataFrame) -> _UncommittedBatch:
        """Write an uncommitted batch to a new directory, which is deleted if the batch is empty."""
        df = df.select(*self.schema.names).to(self.schema)
        for column in self.dated_by:
            # Replace nulls so row groups can be skipped; null is reserved for files without this column.
            day = F.coalesce(column, literal(EPOCH)).cast(DATE)
            df = df.withColumn(_day_column_name(column), day)
        batch_dir = files.UniqueDirectory(self.spark, f"{self.location}/data")
        df.write.parquet(batch_dir.location)
        written_df = self._scan([batch_dir.location])
        max_values = _get_max_values(written_df, self._tracked)
        if all(value is None for value in max_values.values()) and written_df.isEmpty():
            batch_dir.discard()
            return _UncommittedBatch([], max_values)
        return _UncommittedBatch([batch_dir.location], max_values)

    def _commit(
        self,
        base_version: TableVersion,
        paths: list[str],
        max_values: dict[str, HighWaterMark],
        offset: ReaderOffset | None = None,
    ) -> None:
        offsets = base_version.marks | (
            {offset.reader: offset.position} if offset else {}
        )
        version = TableVersion(base_version.number + 1, paths, offsets, max_values)
        manifest_json = json.dumps(asdict(version), indent=1, default=str)
        files.create_text(self.spark, self._version_file(version.number), manifest_json)


def _day_column_name(column: str) -> str:
    return f"_{column}_day"


def _get_max_values(
    df: DataFrame, col_names: Sequence[str]
) -> dict[str, HighWaterMark]:
    return (
        dict(zip(col_names, df.agg(*map(F.max, col_names)).first(), strict=True))
        if col_names
        else {}
    )


def _collect_file_paths(df: DataFrame) -> list[str]:
    """Collect distinct ``file_path`` values. The result is no larger than a scan's file listing."""
    return sorted(
        _uris_to_paths(row[0] for row in df.select("file_path").distinct().collect())
    )


def _uris_to_paths(uris: Iterable[str]) -> set[str]:
    """Convert the percent-encoded file URIs that Spark reports into paths that it can read."""
    return {
        f"{uri.scheme}:{'//' if uri.netloc else ''}{uri.netloc}{unquote(uri.path)}"
        for uri in map(urlsplit, uris)
    }


def _get_path_and_ancestors(path: str) -> list[str]:
    """Return the path and all of its ancestor directories."""
    parts = path.split("/")
    return ["/".join(parts[:depth]) for depth in range(1, len(parts) + 1)]
