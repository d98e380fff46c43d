"""Checkpointing, caching and scratch paths for intermediate results that tolerate executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickwire.session import switched_on

# Without this config, AQE cannot coalesce a cached DataFrame's shuffle partitions, so a small batch
# would be written as thousands of files. Spark reads it only when a DataFrame is persisted.
_COALESCE_CACHED_CONF_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def is_local_mode(spark: SparkSession) -> bool:
    """Return True in local mode, where tasks share the driver's disk and memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_directory(spark: SparkSession) -> str:
    """The folder that all executors share, which a cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting gets a temporary folder instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tickwire-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_directory(spark)}/tickwire-{label}-{uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    get_shared_directory(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a block. Lost partitions are recomputed."""
    with switched_on(df.sparkSession, _COALESCE_CACHED_CONF_KEY):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
