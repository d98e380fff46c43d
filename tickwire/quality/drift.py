"""Schema drift detection between the schemaless raw layer and the fields that staging expects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.functions.evaluation import constant_array, let
from tickwire.functions.json_values import get_top_level_fields


def detect_schema_drift(
    envelopes_df: DataFrame, declared_keys: Sequence[str]
) -> DataFrame:
    """Count envelopes by top-level key and JSON type, with the first and last load time of each.

    An absent declared key is reported as ``missing``, and a payload that is not a JSON object as
    key ``$`` of type ``invalid``. Each payload is parsed once, and only the counts are shuffled.
    """

    def build_field_entry(name: Column, json_type: Column) -> Column:
        return F.struct(name.alias("field_name"), json_type.alias("json_type"))

    def classify_fields(fields: Column) -> Column:
        present = F.transform(
            fields, lambda field: build_field_entry(field["name"], field["json_type"])
        )
        missing_keys = F.array_except(
            constant_array(declared_keys, "string"), fields["name"]
        )
        missing = F.transform(
            missing_keys, lambda name: build_field_entry(name, F.lit("missing"))
        )
        invalid = F.array(build_field_entry(F.lit("$"), F.lit("invalid")))
        return F.coalesce(F.concat(present, missing), invalid)

    return (
        envelopes_df.select(
            "process_at",
            F.inline(let(get_top_level_fields(F.col("data")), classify_fields)),
        )
        .groupBy("field_name", "json_type")
        .agg(
            F.col("field_name").isin(*declared_keys).alias("is_declared"),
            F.count("*").alias("row_count"),
            F.min("process_at").alias("first_loaded_at"),
            F.max("process_at").alias("last_loaded_at"),
        )
    )
