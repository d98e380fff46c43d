"""All-pairs Pearson correlation of many series, using pairwise-complete observations.

Only pairs with too little overlap in time can be pruned up front. The rest of the correlation
matrix is partitioned into square tiles of bounded size. Each task computes one tile with a few
matrix multiplications and emits only results above the threshold, so the candidate pairs are never
materialized as rows or shuffled.
"""

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickwire.functions.evaluation import constant_array
from tickwire.operators.components import connected_components, merge_links
from tickwire.operators.ranking import with_row_number
from tickwire.sources.scratch import checkpoint_dataframe
from tickwire.sources.shipping import distribute_package

SERIES_PER_BLOCK = 1024

# A variance below this fraction of its sum of squares has lost precision to cancellation.
_CANCELLATION_TOLERANCE = 1e-4


def find_correlated_pairs(
    observations_df: DataFrame,
    min_overlap: int,
    threshold: float,
    block_size: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Return pairs with ``min_overlap`` or more common steps and ``abs(r)`` above ``threshold``.

    ``observations_df`` has a string ``series``, an integer ``step`` and a ``value``, with one row
    per series and step. The result has the series names ``first`` and ``second`` in sorted order,
    their ``common`` step count and their correlation ``r``.
    """

    def find_tile_pairs(tile_key: tuple, vectors_pdf: pd.DataFrame) -> pd.DataFrame:
        tile = _correlate_tile(tile_key, vectors_pdf, min_overlap)
        mask = np.abs(tile.r) > threshold
        first, second = np.sort(tile.members_at(mask), axis=0)
        pair_names = {"first": tile.names[first], "second": tile.names[second]}
        return pd.DataFrame(
            {**pair_names, "common": tile.common[mask], "r": tile.r[mask]}
        )

    return _partition_into_tiles(
        observations_df, min_overlap, block_size
    ).applyInPandas(
        find_tile_pairs, "first string, second string, common long, r double"
    )


def find_correlated_groups(
    observations_df: DataFrame,
    min_overlap: int,
    threshold: float,
    block_size: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Group series into connected components, treating correlations above ``threshold`` as edges.

    Each ``series`` with at least one edge gets its degree as ``link_count`` and the minimum name in
    its component as ``group``. Each tile emits one row per connected series with its tile-local
    component, so the output stays linear in size even for a fully connected group.
    """

    def find_tile_components(
        tile_key: tuple, vectors_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        tile = _correlate_tile(tile_key, vectors_pdf, min_overlap)
        edges = tile.members_at(tile.r > threshold)
        nodes, degrees = np.unique(edges, return_counts=True)
        labels = merge_links(np.arange(len(tile.names)), edges)[nodes]
        return pd.DataFrame(
            {
                "series": tile.names[nodes],
                "local": tile.names[labels],
                "link_count": degrees,
            }
        )

    tile_components_df = checkpoint_dataframe(
        _partition_into_tiles(observations_df, min_overlap, block_size).applyInPandas(
            find_tile_components, "series string, local string, link_count long"
        )
    )
    groups_df = connected_components(tile_components_df.select("series", "local")).toDF(
        "series", "group"
    )
    return (
        tile_components_df.groupBy("series")
        .agg(F.sum("link_count").alias("link_count"))
        .join(groups_df, "series")
    )


def _partition_into_tiles(
    observations_df: DataFrame, min_overlap: int, block_size: int
) -> GroupedData:
    """Split the series into blocks by first step and assign each block pair its own partition.

    A series is replicated only to blocks it can overlap by at least ``min_overlap`` steps. The
    later blocks that a block overlaps form a contiguous range directly after it, so tile IDs can be
    derived from one step range per block.
    """
    distribute_package(observations_df.sparkSession)
    vectors_df = (
        observations_df.groupBy("series")
        .agg(
            F.collect_list(F.struct("step", "value")).alias("points"),
            F.min("step").alias("first"),
            F.max("step").alias("last"),
        )
        .where(F.array_size("points") >= min_overlap)
        .select("series", "points.step", "points.value", "first", "last")
    )
    vectors_df = with_row_number(
        vectors_df.orderBy("first", "last", "series"), "block", start=0
    )
    vectors_df = vectors_df.withColumn(
        "block", F.floor(F.col("block") / block_size).cast("int")
    )
    block_ranges = sorted(
        vectors_df.groupBy("block").agg(F.min("first"), F.max("last")).collect()
    )
    first_steps = [row[1] for row in block_ranges]
    last_steps = [row[2] for row in block_ranges]
    tile_counts = (
        bisect_right(first_steps, last - min_overlap + 1) - block
        for block, _, last in block_ranges
    )
    tile_offsets = list(accumulate(tile_counts, initial=0))

    def get_block_value(values: list[int], block: Column | str) -> Column:
        return F.get(constant_array(values, "bigint"), block)

    def has_min_overlap(block: Column) -> Column:
        first = get_block_value(first_steps, block)
        last = get_block_value(last_steps, block)
        return F.least("last", last) - F.greatest("first", first) + 1 >= min_overlap

    candidate_blocks = F.filter(
        constant_array([row.block for row in block_ranges], "int"), has_min_overlap
    )
    block_cols = {
        "row_block": F.least("block", "other"),
        "column_block": F.greatest("block", "other"),
    }
    tile_id = (
        get_block_value(tile_offsets, "row_block")
        + F.col("column_block")
        - F.col("row_block")
    )
    return (
        vectors_df.withColumn("other", F.explode(candidate_blocks))
        .withColumns(block_cols)
        .withColumn("tile", tile_id.cast("int"))
        .repartitionById(max(tile_offsets[-1], 1), "tile")
        .groupBy(*block_cols, "tile")
    )


@dataclass(frozen=True)
class _CorrelationTile:
    """A tile of the correlation matrix; ``rows`` and ``columns`` index the sorted ``names``."""

    names: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    common: np.ndarray
    r: np.ndarray

    def members_at(self, mask: np.ndarray) -> np.ndarray:
        """Return a ``(2, n)`` array with the pair of ``names`` indices for each true cell."""
        row_idx, col_idx = np.nonzero(mask)
        return np.stack([self.rows[row_idx], self.columns[col_idx]])


def _correlate_tile(
    tile_key: tuple, vectors_pdf: pd.DataFrame, min_overlap: int
) -> _CorrelationTile:
    """Compute one tile. ``r`` is NaN for undefined correlations, self-pairs and duplicate pairs."""
    vectors_pdf = vectors_pdf.sort_values("series")
    row_idx, col_idx = (
        np.flatnonzero(vectors_pdf["block"] == block) for block in tile_key[:2]
    )
    values = _align_series(vectors_pdf)
    overlap, r = _correlate_pairwise(values[row_idx], values[col_idx], min_overlap)
    if tile_key[0] == tile_key[1]:
        r[np.tril_indices_from(r)] = np.nan
    return _CorrelationTile(
        vectors_pdf["series"].to_numpy(), row_idx, col_idx, overlap.astype(np.int64), r
    )


def _align_series(vectors_pdf: pd.DataFrame) -> np.ndarray:
    """Build a matrix with one median-centred row per series and NaN for missing values.

    There is one column for each step that occurs in at least two series.
    """
    row_idx = np.repeat(np.arange(len(vectors_pdf)), vectors_pdf["step"].map(len))
    centred = np.concatenate(
        [values - np.median(values) for values in vectors_pdf["value"]]
    )
    steps = np.concatenate(vectors_pdf["step"].tolist())
    _, step_idx, series_counts = np.unique(
        steps, return_inverse=True, return_counts=True
    )
    is_shared = series_counts > 1
    mask = is_shared[step_idx]
    aligned = np.full((len(vectors_pdf), is_shared.sum()), np.nan)
    aligned[row_idx[mask], (np.cumsum(is_shared) - 1)[step_idx[mask]]] = centred[mask]
    return aligned


def _correlate_pairwise(
    left: np.ndarray, right: np.ndarray, min_overlap: int
) -> tuple[np.ndarray, ...]:
    """Return the common step count and correlation for every ``left`` and ``right`` row pair."""
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).astype(float).T
    overlap = has_x @ has_y
    sum_x, sum_y = x @ has_y, has_x @ y
    sum_sq_x = (x * x) @ has_y
    sum_sq_y = has_x @ (y * y)
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / overlap
        sq_dev_y = sum_sq_y - sum_y**2 / overlap
        r = (x @ y - sum_x * sum_y / overlap) / np.sqrt(sq_dev_x * sq_dev_y)

    is_eligible = (overlap >= min_overlap) & (sum_sq_x > 0) & (sum_sq_y > 0)
    is_imprecise = (sq_dev_x < _CANCELLATION_TOLERANCE * sum_sq_x) | (
        sq_dev_y < _CANCELLATION_TOLERANCE * sum_sq_y
    )
    needs_recompute = is_eligible & is_imprecise
    for row in np.flatnonzero(needs_recompute.any(axis=1)):
        r[row, needs_recompute[row]] = _correlate_two_pass(
            left[row], right[needs_recompute[row]]
        )
    return overlap, np.where(is_eligible, np.clip(r, -1, 1), np.nan)


def _correlate_two_pass(series: np.ndarray, other_series: np.ndarray) -> np.ndarray:
    """Correlate a series with others, centring each pair first; NaN if either side is constant."""
    pairs = np.where(
        np.isfinite(series + other_series),
        np.broadcast_arrays(series, other_series),
        np.nan,
    )
    pairs -= np.nanmin(pairs, axis=2, keepdims=True)
    x, y = np.nan_to_num(pairs - np.nanmean(pairs, axis=2, keepdims=True))
    with np.errstate(invalid="ignore"):
        return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
