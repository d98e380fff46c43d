"""Helpers that reduce the cost of building and evaluating column expressions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly."""
    return F.get(F.transform(F.array(value), body), 0)


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding ``lit``'s JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
