"""Audits for source freshness, completeness across layers and candle consistency."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.functions.json_values import get_top_level_string
from tickwire.functions.times import MICROS_PER_HOUR, epoch_micros, literal
from tickwire.ingest.kinds import RecordType
from tickwire.operators.frames import from_values, union_all
from tickwire.schemas import TEXT, columns

# Freshness thresholds: a source older than this many hours gets a warning or an error.
WARN_AFTER_HOURS = 12
ERROR_AFTER_HOURS = 24

CANDLE_FAULT_CONDITIONS = {
    "price_not_positive": "least(open_price, high_price, low_price, close_price) <= 0",
    "high_below_low": "high_price < low_price",
    "body_above_high": "greatest(open_price, close_price) > high_price",
    "body_below_low": "least(open_price, close_price) < low_price",
    "negative_activity": "least(volume, quote_asset_volume, number_of_trades) < 0",
    "taker_volume_above_total": "taker_buy_base_asset_volume > volume",
    "closes_before_opening": "close_time < open_time",
}

_LAYER_PRESENCE_COLUMNS = ("in_docs", "in_raw", "in_staged")


def check_freshness(
    envelopes_df: DataFrame,
    series_key: Column,
    now: datetime,
    warn_after_hours: float = WARN_AFTER_HOURS,
    error_after_hours: float = ERROR_AFTER_HOURS,
) -> DataFrame:
    """Return the age and freshness status of the latest load, per series and for the whole table.

    The table-level row has a null series. An empty table still gets this row, with an error status.
    """
    loads_df = envelopes_df.select(
        F.explode(F.array(series_key, F.lit(None))).alias("series"), "process_at"
    )
    placeholder_df = from_values(
        envelopes_df.sparkSession, [(None,)], columns(series=TEXT)
    )
    age_hours = (
        epoch_micros(literal(now)) - epoch_micros(F.col("last_loaded_at"))
    ) / MICROS_PER_HOUR
    status = (
        F.when(age_hours <= warn_after_hours, "pass")
        .when(age_hours <= error_after_hours, "warn")
        .otherwise("error")
    )
    return (
        union_all([loads_df, placeholder_df])
        .groupBy("series")
        .agg(F.max("process_at").alias("last_loaded_at"))
        .withColumns({"age_hours": age_hours, "status": status})
    )


def source_freshness(
    envelopes_df: DataFrame, kind: RecordType, now: datetime
) -> DataFrame:
    """Check the freshness of a record type's raw table, overall and per symbol or feed."""
    return check_freshness(
        envelopes_df, get_top_level_string(F.col("data"), kind.series_key), now
    )


def layer_backlog(
    documents_df: DataFrame, raw_df: DataFrame, staged_df: DataFrame, id_column: str
) -> DataFrame:
    """Count total and stranded IDs, grouped by the layers that contain them."""
    return (
        trace_ids_across_layers(documents_df, raw_df, staged_df, id_column)
        .groupBy(*_LAYER_PRESENCE_COLUMNS)
        .agg(
            F.count("*").alias("id_count"),
            F.count_if("is_stranded").alias("stranded_count"),
        )
    )


def trace_ids_across_layers(
    documents_df: DataFrame, raw_df: DataFrame, staged_df: DataFrame, id_column: str
) -> DataFrame:
    """Flag which layers contain each ID; ``id_column`` is the staged table's ID column.

    An ID is stranded if it was loaded at or before the staged table's high watermark but is not
    staged, so incremental staging will never pick it up.
    """
    layer_ids_df = union_all(
        [
            documents_df.select(
                F.col("doc_id").alias("id"), F.lit(True).alias("in_docs")
            ),
            raw_df.select("id", "process_at", F.lit(True).alias("in_raw")),
            staged_df.select(
                F.col(id_column).alias("id"), F.lit(True).alias("in_staged")
            ),
        ]
    )
    high_watermark = staged_df.agg(F.max("process_at")).scalar()
    return (
        layer_ids_df.filter(F.col("id") != "")
        .fillna(False, _LAYER_PRESENCE_COLUMNS)
        .groupBy("id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in (*_LAYER_PRESENCE_COLUMNS, "process_at")
            )
        )
        .withColumn(
            "is_stranded", ~F.col("in_staged") & (F.col("process_at") <= high_watermark)
        )
    )


def implausible_candles(candles_df: DataFrame) -> DataFrame:
    """Return one row per candle and violated consistency rule, named in ``fault``.

    These candles pass the single-column checks but still distort the bars.
    Null values do not count as violations.
    """
    faults = (
        F.when(F.expr(condition), name)
        for name, condition in CANDLE_FAULT_CONDITIONS.items()
    )
    return candles_df.filter(" OR ".join(CANDLE_FAULT_CONDITIONS.values())).select(
        "candle_id",
        "symbol",
        "candle_interval",
        "open_time",
        F.explode(F.array_compact(F.array(*faults))).alias("fault"),
    )
