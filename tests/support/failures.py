"""Fault injection that simulates a process crash at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from tickwire.sources import files


@contextmanager
def stopping_before_commit(table: str) -> Iterator[None]:
    """Fail every write to a table after its rows are written but before they are committed."""
    original_create_text = files.create_text

    def create_text_or_fail(spark, location, text):
        if f"/{table}/versions/" in location:
            raise OSError(f"stopped before the commit of {table}")
        original_create_text(spark, location, text)

    with patch.object(files, "create_text", create_text_or_fail):
        yield
