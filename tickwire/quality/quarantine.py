"""Split a staged table into rows that pass its checks and rows to quarantine."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.operators.frames import union_all
from tickwire.operators.keys import last_per_key
from tickwire.quality.checks import Check, Unique, fails_any_check, get_row_checks
from tickwire.quality.suite import CHECKS, ID_COLUMNS
from tickwire.sources.scratch import checkpoint_dataframe

# Sort order for staged tables that can have duplicate IDs; the last row per ID is kept.
DEDUP_ORDER_COLUMNS = {"articles": ("process_at", "pub_date", "title")}


class QuarantineSplit(NamedTuple):
    """Kept and quarantined rows, with every input row in exactly one of the two.

    Quarantined rows (``set_aside``) list their ``failed_checks``.
    """

    kept: DataFrame
    set_aside: DataFrame


def split_staged_table(
    staged_df: DataFrame, table: str, in_scope: Column | bool = True
) -> QuarantineSplit:
    """Split a staged table into kept and quarantined rows.

    ``staged_df`` must be read directly from its files. Rows that do not match the ``in_scope``
    condition are kept without validation.
    """
    checks = get_row_checks(CHECKS, table)
    in_scope = F.lit(in_scope)
    failed_checks = F.array_compact(
        F.array(*(F.when(c.is_violated(), _check_label(c)) for c in checks))
    )
    invalid_df = staged_df.filter(in_scope & fails_any_check(checks)).withColumn(
        "failed_checks", failed_checks
    )
    valid_df = staged_df.filter(~(in_scope & fails_any_check(checks)))
    if table not in DEDUP_ORDER_COLUMNS or not valid_df.inputFiles():
        return QuarantineSplit(valid_df, invalid_df)
    deduplicated_df, duplicates_df = _split_duplicates(
        valid_df, Unique(table, ID_COLUMNS[table]), in_scope
    )
    return QuarantineSplit(deduplicated_df, union_all([invalid_df, duplicates_df]))


def _split_duplicates(
    df: DataFrame, check: Unique, in_scope: Column
) -> QuarantineSplit:
    """Deduplicate by ID, breaking ties by row index and file path.

    The rows to keep come from an aggregate and every join uses the unique file position, so even
    an ID that covers most of the table does not cause task skew.
    """
    indexed_df = df.withColumn(
        "_place", F.struct("_metadata.row_index", "_metadata.file_path")
    )
    order_columns = (*DEDUP_ORDER_COLUMNS[check.table], "_place")
    candidates_df = indexed_df.filter(in_scope)
    latest_df = last_per_key(
        candidates_df.select(check.column, *order_columns),
        [check.column],
        order_columns,
    )
    duplicate_positions_df = checkpoint_dataframe(
        candidates_df.select("_place").join(latest_df, "_place", "left_anti")
    )
    duplicates_df = indexed_df.join(duplicate_positions_df, "_place", "left_semi").drop(
        "_place"
    )
    return QuarantineSplit(
        indexed_df.join(duplicate_positions_df, "_place", "left_anti").drop("_place"),
        duplicates_df.withColumn("failed_checks", F.array(_check_label(check))),
    )


def _check_label(check: Check) -> Column:
    return F.lit(f"{check.name}({check.column})")
