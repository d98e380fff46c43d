"""Helpers for building small synthetic corpora and checking results."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.operators.frames import from_values
from tickwire.schemas import INT, LONG, TEXT, columns

# Column names that the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "_salt block bucket cluster component_id content count digest fingerprint ids keep_id kept"
    " length node offset original part payload piece rank row score share size space statistics"
    " term vector words"
).split()


def generate_text(
    rng: Random, num_words: int, syllables: str = "ta ke mi so lu an er on"
) -> str:
    """Generate sentences of random words built from the given syllables."""
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


# Covers null, empty and very long texts, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "same text"),
    (4, "same text"),
    (5, "same text"),
    (5, "another text under that id"),
    (None, "no id"),
    (None, None),
    (-6, "É 中文 😀 \0 12345"),
    (7, generate_text(Random(0), 40_000)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame in a few partitions, plus columns operators must ignore."""
    docs = from_values(spark, rows, columns(doc_id=LONG, text=TEXT))
    return with_conflicting_columns(docs).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return from_values(spark, rows, columns(doc_id=LONG, label=INT))


def collect_sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def reference_component_ids(ids: list, is_linked) -> list:
    """Return the minimum ID in each node's connected component, using breadth-first search."""
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            component = [start]
            for node in component:
                component += [
                    n
                    for n in range(len(ids))
                    if is_linked(node, n) and n not in component
                ]
            min_id = min(
                (ids[node] for node in component if ids[node] is not None), default=None
            )
            component_ids |= dict.fromkeys(component, min_id)
    return [component_ids[node] for node in range(len(ids))]
