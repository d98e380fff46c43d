"""Distribute this package to the Python workers of executors that do not have it installed."""

import io
import os
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from tickwire.sources import files
from tickwire.sources.scratch import is_local_mode, new_scratch_path

_PACKAGE_DIR = Path(__file__).absolute().parent.parent

_distribution_lock = Lock()
_sessions_with_package: WeakSet[SparkSession] = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Make the package importable by the session's tasks, wherever the driver loaded it from.

    Does nothing if the package runs from an archive, as ``--py-files`` has already distributed it.
    """
    with _distribution_lock:
        if spark in _sessions_with_package or not _PACKAGE_DIR.is_dir():
            return
        if is_local_mode(spark):
            worker_env = spark.sparkContext.environment
            python_paths = filter(
                None, [str(_PACKAGE_DIR.parent), worker_env.get("PYTHONPATH")]
            )
            worker_env["PYTHONPATH"] = os.pathsep.join(python_paths)
        else:
            _upload_package_archive(spark)
        _sessions_with_package.add(spark)


def _upload_package_archive(spark: SparkSession) -> None:
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    archive_path = files.qualify_path(
        spark, f"{new_scratch_path(spark, 'library')}.zip"
    )
    files.write_bytes_atomically(spark, archive_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)
    if spark.conf.get("spark.sql.artifact.isolation.enabled") == "true":
        # With artifact isolation, workers only look for the archive in the session's own artifacts.
        archive_name = archive_path.rpartition("/")[2]
        spark._jsparkSession.addArtifact(
            zip_buffer.getvalue(), f"pyfiles/{archive_name}"
        )
