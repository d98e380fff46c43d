"""Unpacking the JSON of raw envelopes into the typed columns of the staged tables.

An *unpacked* frame has one row per envelope: the staged columns, a list of ``faults`` and, if
there are any, the original ``data``. A missing key or a JSON null is no fault; a value that does
not fit its column is.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, VariantType

from tickwire import schemas
from tickwire.functions.evaluation import let
from tickwire.functions.json_values import is_nested, parse_json_strict, quote_numbers
from tickwire.functions.numbers import parse_decimal, parse_integer
from tickwire.functions.times import literal, parse_iso_time
from tickwire.operators.frames import filter_without_pushdown

# The staged columns that come from a JSON key of another name.
JSON_KEYS: Mapping[str, str] = {
    "candle_interval": "interval",
    "open_price": "open",
    "high_price": "high",
    "low_price": "low",
    "close_price": "close",
}


class _ConversionRule(NamedTuple):
    """How a column type is read: from which JSON type, by what conversion, and expecting what."""

    read_as: DataType
    convert: Callable[[Column], Column]
    expected: str


def _variant_to_string(value: Column) -> Column:
    return F.when(~is_nested(value), value.cast("string"))


def _variant_to_string_array(value: Column) -> Column:
    return let(
        value.try_cast("array<variant>"),
        lambda items: F.when(
            ~F.exists(items, is_nested), items.cast(schemas.TEXT_ARRAY)
        ),
    )


def _parse_count(text: Column) -> Column:
    return parse_integer(text, schemas.INT)


_CONVERSION_RULES = {
    schemas.TEXT: _ConversionRule(
        VariantType(), _variant_to_string, "a text, number or boolean"
    ),
    schemas.TEXT_ARRAY: _ConversionRule(
        VariantType(), _variant_to_string_array, "an array of texts"
    ),
    schemas.TIMESTAMP: _ConversionRule(
        schemas.TEXT, parse_iso_time, "a valid ISO 8601 time"
    ),
    schemas.AMOUNT: _ConversionRule(
        schemas.TEXT, parse_decimal, "a number of up to 12 whole digits"
    ),
    schemas.INT: _ConversionRule(
        schemas.TEXT, _parse_count, "a whole number of up to 32 bits"
    ),
}


def get_declared_keys(staged: StructType) -> list[str]:
    """The JSON keys that an envelope is expected to have: its id, and all that staging unpacks."""
    _, _, _, *content = staged.names
    return ["_id", *(JSON_KEYS.get(name, name) for name in content)]


def unpack(envelopes: DataFrame, staged: StructType, run_time: datetime) -> DataFrame:
    """Type each envelope by a staged table's schema, parsing its JSON once.

    The schema starts with the id, ``process_at`` and ``processed_dttm``; the JSON gives the rest.
    """
    id_field, _, _, *content = staged.fields
    fields = [
        (f.name, JSON_KEYS.get(f.name, f.name), _CONVERSION_RULES[f.dataType])
        for f in content
    ]
    json_schema = schemas.columns(**{key: rule.read_as for _, key, rule in fields})
    document = F.col("document")

    faults = [F.when(document.isNull(), _build_field_error("$", "a JSON object"))]
    for column, key, rule in fields:
        is_given = document[key].isNotNull()
        if rule.read_as == VariantType():
            is_given &= ~F.is_variant_null(document[key])
        faults.append(
            F.when(
                F.col(column).isNull() & is_given,
                _build_field_error(key, rule.expected),
            )
        )

    return (
        envelopes.withColumn(
            "document", parse_json_strict(quote_numbers(F.col("data")), json_schema)
        )
        .withColumns(
            {column: rule.convert(document[key]) for column, key, rule in fields}
        )
        .withColumns({id_field.name: F.col("id"), "processed_dttm": literal(run_time)})
        .select(
            *staged.names, "data", F.array_compact(F.array(*faults)).alias("faults")
        )
        .withColumn("data", F.when(F.array_size("faults") > 0, F.col("data")))
    )


def get_accepted_rows(unpacked: DataFrame) -> DataFrame:
    """The staged rows of the envelopes without a fault."""
    return filter_without_pushdown(unpacked, F.array_size("faults") == 0).drop(
        "data", "faults"
    )


def get_rejected_envelopes(unpacked: DataFrame, table_name: str) -> DataFrame:
    """One row per envelope and JSON key at fault; the key is ``$`` if the whole text is."""
    id_column = F.col(unpacked.columns[0])
    # Expanding the bare column would add an inferred filter that parses every envelope again.
    faults = F.inline(F.when(F.array_size("faults") > 0, F.col("faults")))
    return unpacked.select(
        F.lit(table_name).alias("table_name"),
        id_column.alias("id"),
        "process_at",
        "data",
        faults,
    ).select(*schemas.REJECTED_ENVELOPES.names)


def _build_field_error(key: str, expected: str) -> Column:
    return F.expr(f"struct('{key}' AS field_name, 'expected {expected}' AS reason)")
