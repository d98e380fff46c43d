"""Strict JSON parsing that preserves numeric precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, VariantType

from tickwire.functions.evaluation import let
from tickwire.schemas import TEXT, columns

# Anchored at the end of the previous match. Group 1 is everything up to the next number outside a
# string; group 2 is that number, which must be followed by a comma or a closing bracket or brace.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]+|\\.)*+"|[^"\d-]+)*+)'
    r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,\]}])"
)
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'

# Maps a value's first character to its JSON type. Assumes every string is prefixed with "s".
_JSON_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def quote_numbers(text: Column) -> Column:
    """Quote the numbers in a JSON string so they are parsed verbatim rather than as doubles."""
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')


def parse_json_strict(text: Column, data_type: DataType) -> Column:
    """Parse JSON, returning null unless the input is exactly one valid value of ``data_type``.

    ``from_json`` returns partial results on error and ignores anything after the first value.
    Wrapping the input in an object with a trailing sentinel detects both cases. Input that
    injects its own sentinel is rejected by counting its values.
    """

    def wrap_with_sentinel(value: Column) -> Column:
        is_single_value = (
            F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
        )
        return F.when(
            is_single_value, F.concat(F.lit('{"items":['), value, F.lit(",null]}"))
        )

    wrapped = let(text, wrap_with_sentinel)
    return let(
        F.from_json(
            wrapped,
            columns(items=ArrayType(data_type), malformed=TEXT),
            _STRICT_JSON_OPTIONS,
        ),
        lambda parsed: F.when(
            parsed["malformed"].isNull() & (F.array_size(parsed["items"]) == 2),
            F.get(parsed["items"], 0),
        ),
    )


def is_nested(value: Column) -> Column:
    """Return whether the variant holds an array or an object."""
    variant_schema = F.schema_of_variant(value)
    return variant_schema.startswith("ARRAY") | variant_schema.startswith("OBJECT")


def get_top_level_string(text: Column, key: str) -> Column:
    """Return a top-level key's value, or null unless the input is an object and it is a string."""
    return let(
        parse_json_strict(text, columns(**{key: VariantType()}))[key],
        lambda value: F.when(
            F.schema_of_variant(value) == "STRING", value.cast("string")
        ),
    )


def get_top_level_fields(text: Column) -> Column:
    """Return the ``name``, ``json_type`` and string ``value`` of each top-level key.

    Returns null if the input is not a JSON object. Duplicate keys keep their last value.
    """

    def to_field_struct(entry: Column) -> Column:
        value = entry["value"]
        json_type = F.when(value.isNull(), "null")
        for first_char, type_name in _JSON_TYPE_BY_FIRST_CHAR.items():
            json_type = json_type.when(value.startswith(first_char), type_name)
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("name"),
            json_type.otherwise("number").alias("json_type"),
            F.substr(value, value.startswith("s").cast("int") + 1).alias("value"),
        )

    def deduplicate_fields(fields: Column) -> Column:
        def is_last_occurrence(field: Column, index: Column) -> Column:
            remaining_names = F.slice(fields["name"], index + 2, F.array_size(fields))
            return ~F.array_contains(remaining_names, field["name"])

        has_duplicates = F.array_size(F.array_distinct(fields["name"])) < F.array_size(
            fields
        )
        return F.when(has_duplicates, F.filter(fields, is_last_occurrence)).otherwise(
            fields
        )

    prefixed_map = parse_json_strict(
        F.regexp_replace(text, _STRING_PATTERN, '"s$1'), MapType(TEXT, TEXT)
    )
    return let(
        F.transform(F.map_entries(prefixed_map), to_field_struct), deduplicate_fields
    )
