"""Read and write document collections as directories of JSON Lines files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# By default, Spark's JSON writer omits null fields and truncates timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def export_documents(documents_df: DataFrame, location: str) -> None:
    """Write documents as JSON Lines to a directory that must not already exist."""
    documents_df.write.options(**LOSSLESS_JSON_OPTIONS).json(location)


def scan_documents(
    spark: SparkSession,
    location: str,
    schema: StructType,
    where: Column | None = None,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Read documents with an optional filter and projection. A malformed line fails the read."""
    documents_df = (
        spark.read.schema(schema)
        .options(**LOSSLESS_JSON_OPTIONS, mode="FAILFAST")
        .json(location)
    )
    return (documents_df if where is None else documents_df.filter(where)).select(
        *columns
    )


def read_raw_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read each non-blank line as unparsed ``data``, with its source ``file`` and ``place``.

    ``place`` is a sort key that orders documents by file path, then by position within the file.
    """
    lines_df = spark.read.text(location, recursiveFileLookup=True)
    file_path = F.col("_metadata.file_path")
    sort_key = F.struct(
        file_path, "_metadata.file_block_start", F.monotonically_increasing_id()
    )
    documents_df = lines_df.select(
        F.col("value").alias("data"), file_path.alias("file"), sort_key.alias("place")
    )
    return documents_df.filter(F.col("data").rlike(r"\S"))
