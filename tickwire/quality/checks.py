"""Column-level data quality checks and their failure counts. Nulls fail only ``NotNull``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.operators.frames import from_values, union_all, where_present
from tickwire.schemas import CHECK_KEY, CHECK_OUTCOMES, INT, columns, concat_schemas


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column of one table."""

    name: ClassVar[str]
    table: str
    column: str


class NotNull(Check):
    """Fails once per row in which the column is null."""

    name = "not_null"

    def is_violated(self) -> Column:
        """Return a condition that is true for rows that violate the check."""
        return F.isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Fails once per distinct value that is not in ``values``."""

    name = "accepted_values"
    values: tuple[str, ...]

    def is_violated(self) -> Column:
        """Return a condition that is true for rows that violate the check."""
        return F.col(self.column).isNotNull() & ~F.col(self.column).isin(*self.values)


class Unique(Check):
    """Fails once per value that occurs more than once."""

    name = "unique"

    def repeated(self, df: DataFrame) -> DataFrame:
        """Return each duplicated ``value`` with its ``row_count``."""
        grouped = where_present(df, self.column).groupBy(
            F.col(self.column).alias("value")
        )
        return grouped.agg(F.count("*").alias("row_count")).filter(
            F.col("row_count") > 1
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Fails once per row whose value is not in the column of the same name in ``parent``."""

    name = "relationship"
    parent: str


RowCheck = NotNull | AcceptedValues


def get_row_checks(checks: Sequence[Check], table: str) -> list[RowCheck]:
    """Return the table's row-level checks, which evaluate each row independently."""
    return [
        check
        for check in checks
        if check.table == table and isinstance(check, RowCheck)
    ]


def fails_any_check(checks: Sequence[RowCheck]) -> Column:
    """Return a condition that is true for rows that fail at least one check."""
    return reduce(or_, (check.is_violated() for check in checks), F.lit(False))


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its ``failures`` and ``status``, using a single Spark query."""
    table_names = dict.fromkeys(
        check.table for check in checks if isinstance(check, RowCheck)
    )
    failure_dfs = []
    if table_names:
        violations_df = union_all(
            _find_violations(tables[name], checks, name) for name in table_names
        )
        failure_count = F.when(F.col("bad_value").isNull(), F.count("*")).otherwise(1)
        failure_dfs.append(
            violations_df.groupBy("number", "bad_value").agg(
                failure_count.alias("failures")
            )
        )
    for index, check in enumerate(checks):
        if isinstance(check, Unique):
            duplicates_df = check.repeated(tables[check.table])
            failure_dfs.append(
                duplicates_df.selectExpr(f"{index} AS number", "1L AS failures")
            )
        elif isinstance(check, Relationship):
            child_df = tables[check.table].select(check.column)
            orphans_df = find_orphans(child_df, tables[check.parent], check.column)
            failure_dfs.append(
                orphans_df.selectExpr(f"{index} AS number", "row_count AS failures")
            )
    metadata_df = _build_check_metadata(failure_dfs[0].sparkSession, checks)
    status = F.when(F.col("failures") == 0, "pass").otherwise("fail")
    return (
        union_all([*failure_dfs, metadata_df])
        .groupBy("number")
        .agg(
            *(F.max(name).alias(name) for name in CHECK_KEY.names),
            F.zeroifnull(F.sum("failures")).alias("failures"),
        )
        .withColumns({"severity": F.lit("error"), "status": status})
        .select(*CHECK_OUTCOMES.names)
    )


def find_orphans(child_df: DataFrame, parent_df: DataFrame, join_key: str) -> DataFrame:
    """Return each distinct child row with no matching parent, along with its ``row_count``.

    Null keys are ignored. Both sides are deduplicated first, so a hot key cannot skew the join.
    """
    counts_df = child_df.groupBy(*child_df.columns).agg(
        F.count(join_key).alias("row_count")
    )
    parent_keys_df = parent_df.groupBy(join_key).agg(F.count("*").alias("parents"))
    # Avoid an anti join: the optimizer could push it below the aggregate, onto unaggregated rows.
    unmatched_df = counts_df.join(parent_keys_df, join_key, "left").filter(
        F.col("parents").isNull()
    )
    return unmatched_df.filter(F.col("row_count") > 0).select(*counts_df.columns)


def failing_rows(df: DataFrame, checks: Sequence[Check], id_check: Unique) -> DataFrame:
    """Count a table's failing rows per ID and failed check.

    ``id_check`` must be one of ``checks`` and specifies the table and its ID column.
    """
    row_id = F.col(id_check.column).alias("row_id")
    violations_df = (
        _find_violations(df, checks, id_check.table, row_id)
        .groupBy("row_id", "number")
        .agg(F.count("*").alias("row_count"), F.min("bad_value").alias("bad_value"))
    )
    duplicates_df = id_check.repeated(df).selectExpr(
        "value AS row_id", f"{checks.index(id_check)} AS number", "row_count"
    )
    return (
        union_all([violations_df, duplicates_df])
        .join(_build_check_metadata(df.sparkSession, checks), "number")
        .select("row_id", "column_name", "check_name", "row_count", "bad_value")
    )


def _build_check_metadata(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """Build a lookup of each check's table, column and name, keyed by its index (``number``)."""
    rows = (
        (index, check.table, check.column, check.name)
        for index, check in enumerate(checks)
    )
    return from_values(spark, rows, concat_schemas(columns(number=INT), CHECK_KEY))


def _find_violations(
    df: DataFrame, checks: Sequence[Check], table: str, *extra_columns: Column
) -> DataFrame:
    """Return one row per input row and failed check, with its ``number`` and the ``bad_value``."""

    def build_violation(check: RowCheck) -> Column:
        struct_sql = f"struct({checks.index(check)} AS number, string(`{check.column}`) AS bad_value)"
        return F.when(check.is_violated(), F.expr(struct_sql))

    row_checks = get_row_checks(checks, table)
    violations = F.array_compact(F.array(*map(build_violation, row_checks)))
    return df.filter(fails_any_check(row_checks)).select(
        *extra_columns, F.inline(violations)
    )
