"""Hadoop FileSystem helpers for file operations that PySpark does not expose."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return True if the file or directory exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return True if any path matches the glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return bool(file_system.globStatus(path))


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    write_bytes_atomically(spark, location, text.encode())


def write_bytes_atomically(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        file_system.delete(temp_path, False)
        raise FileExistsError(location)


def create_directory(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)


class UniqueDirectory:
    """A uniquely named directory that its creator can safely delete."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._file_system, self._path = _get_filesystem_and_path(
            spark, f"{parent}/{uuid4().hex}"
        )
        self.location: str = self._path.toString()

    def discard(self) -> None:
        """Recursively delete the directory."""
        self._file_system.delete(self._path, True)


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
