"""Find symbols with correlated daily returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.market.trends import get_change_bps
from tickwire.operators.correlation import find_correlated_groups, find_correlated_pairs
from tickwire.operators.frames import where_present
from tickwire.operators.groups import with_group_aggregates
from tickwire.sources.scratch import checkpoint_dataframe

MIN_COMMON_DAYS = 30
PAIR_THRESHOLD = 0.5
GROUP_THRESHOLD = 0.8


def find_correlated_symbol_pairs(
    bars: DataFrame,
    threshold: float = PAIR_THRESHOLD,
    min_common_days: int = MIN_COMMON_DAYS,
) -> DataFrame:
    """Find symbol pairs with strong positive or negative return correlation on their common days."""
    pairs = find_correlated_pairs(
        _select_daily_returns(bars), min_common_days, threshold
    )
    return pairs.toDF("symbol_a", "symbol_b", "common_days", "r")


def find_comoving_symbol_groups(
    bars: DataFrame,
    threshold: float = GROUP_THRESHOLD,
    min_common_days: int = MIN_COMMON_DAYS,
) -> DataFrame:
    """Assign each symbol to its connected component in the graph of strongly correlated pairs."""
    components = find_correlated_groups(
        _select_daily_returns(bars), min_common_days, threshold
    )
    group_size = F.count("*").alias("group_size")
    components_with_size = with_group_aggregates(
        checkpoint_dataframe(components), ["group"], "series", group_size
    )
    members = components_with_size.withColumnRenamed("series", "symbol")
    return (
        bars.select("symbol")
        .distinct()
        .join(members, "symbol", "left")
        .fillna({"group_size": 1, "link_count": 0})
        .withColumn("group_symbol", F.coalesce("group", "symbol"))
        .select("symbol", "group_symbol", "group_size", "link_count")
    )


def _select_daily_returns(bars: DataFrame) -> DataFrame:
    return where_present(bars, "price_change_pct").select(
        F.col("symbol").alias("series"),
        F.unix_date("trade_date").alias("step"),
        get_change_bps().alias("value"),
    )
