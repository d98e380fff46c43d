"""Parse candle API responses, which are JSON arrays of positional arrays."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickwire.functions.evaluation import let
from tickwire.functions.json_values import parse_json_strict, quote_numbers
from tickwire.functions.numbers import parse_decimal, parse_integer
from tickwire.functions.text import upper_case
from tickwire.functions.times import from_epoch_millis
from tickwire.ingest.payloads import deduplicate_payloads, records_of, with_parse_result
from tickwire.schemas import INT, TEXT_ARRAY


def _parse_time(text: Column) -> Column:
    return from_epoch_millis(parse_integer(text))


def _parse_count(text: Column) -> Column:
    return parse_integer(text, INT)


# Parsers for the candle fields, in API response order. Extra trailing elements are ignored.
ELEMENT_PARSERS = {
    "open_time": _parse_time,
    "open": parse_decimal,
    "high": parse_decimal,
    "low": parse_decimal,
    "close": parse_decimal,
    "volume": parse_decimal,
    "close_time": _parse_time,
    "quote_asset_volume": parse_decimal,
    "number_of_trades": _parse_count,
    "taker_buy_base_asset_volume": parse_decimal,
    "taker_buy_quote_asset_volume": parse_decimal,
}


def parse_candle_payloads(
    payloads: DataFrame, latest_n: int | None = None
) -> DataFrame:
    """Parse each response into a status and typed candles, keeping the last ``latest_n`` if set.

    A single missing or invalid value rejects the whole response, because the remaining elements
    may not be in their expected positions.
    """
    raw_candles = parse_json_strict(quote_numbers(F.col("body")), ArrayType(TEXT_ARRAY))
    typed_candles = let(
        upper_case(F.col("symbol")),
        lambda symbol: F.transform(
            raw_candles, lambda elements: _build_candle_struct(symbol, elements)
        ),
    )
    decoded_df = deduplicate_payloads(payloads).withColumn("candles", typed_candles)
    candles = F.col("candles")
    parse_error = F.when(
        candles.isNull(), "the body is not a JSON array of arrays"
    ).when(
        F.exists(candles, _is_incomplete),
        "a candle has a value that is missing or does not fit",
    )
    if latest_n is not None:
        candles = F.reverse(F.slice(F.reverse(candles), 1, latest_n))
    return with_parse_result(decoded_df, candles, parse_error).drop("candles")


def decode_candles(payloads: DataFrame, latest_n: int | None = None) -> DataFrame:
    """Return one row per candle in the accepted responses, including duplicates."""
    return records_of(parse_candle_payloads(payloads, latest_n))


def _build_candle_struct(symbol: Column, elements: Column) -> Column:
    fields = {
        name: parse(F.get(elements, index)).alias(name)
        for index, (name, parse) in enumerate(ELEMENT_PARSERS.items())
    }
    time_fields = fields.pop("open_time"), fields.pop("close_time")
    return F.struct(
        symbol.alias("symbol"), "candle_interval", *time_fields, *fields.values()
    )


def _is_incomplete(candle: Column) -> Column:
    return reduce(or_, (candle[name].isNull() for name in ELEMENT_PARSERS))
