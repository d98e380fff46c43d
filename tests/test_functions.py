"""Unit tests for column expressions. Malformed inputs are synthetic test data."""

import math
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction
from random import Random

from pyspark.sql import functions as F

from tests.support.rows import make_df
from tickwire.functions import html, json_values, labels, numbers, text, times
from tickwire.schemas import (
    AMOUNT,
    INT,
    LONG,
    PERCENT,
    TEXT,
    TEXT_ARRAY,
    TIMESTAMP,
    columns,
)


def assert_column_outputs(spark, column_fn, cases, data_type=TEXT):
    """Assert that ``column_fn`` maps each input in ``cases`` to its expected output."""
    cases = list(cases.items() if isinstance(cases, dict) else cases)
    input_df = make_df(
        spark, columns(value=data_type), ({"value": value} for value, _ in cases)
    )
    assert [
        tuple(row)
        for row in input_df.select("value", column_fn(input_df.value)).collect()
    ] == cases


def test_parse_decimal_preserves_precision_and_rounds_half_away_from_zero(spark):
    cases = {
        "123456789012.12345678": Decimal("123456789012.12345678"),
        "1.2345678901212345678e11": Decimal("123456789012.12345678"),
        "0.000000005": Decimal("0.00000001"),
        "-0.000000005": Decimal("-0.00000001"),
        "0.0000000049999999999999999999999999999999999": 0,
        "999999999999.999999995": None,
        "1e00002": 100,
        "1e-999999999": 0,
        "0e999999999": 0,
        "1e999999999": None,
        "99999999999999999e-1": None,
        "e-999999999": None,
        "1,5": None,
        "1.2.3": None,
        "NaN": None,
        "": None,
    }
    assert_column_outputs(spark, numbers.parse_decimal, cases)


def test_parse_integer_accepts_whole_numbers_in_any_notation(spark):
    cases = {
        "12": 12,
        "12.0": 12,
        "1.2e1": 12,
        "-0": 0,
        "1e00002": 100,
        "0.0e-99999": 0,
    }
    cases |= dict.fromkeys(
        ["12.5", "2147483648", "x", "1e-25", "12.00000000000000000001", "0.6"]
    )
    assert_column_outputs(spark, lambda value: numbers.parse_integer(value, INT), cases)


def test_rounded_percent_matches_exact_fraction_rounding(spark):
    rng = Random(1)
    pairs = [
        ("0.01", "200"),
        ("-0.01", "200"),
        ("0.01", "-200"),
        ("999999999999", "0.00000001"),
    ]
    pairs.append(
        ("45000000", "900000000000.00000001")
    )  # Just below the rounding tie at 0.005
    pairs += [(rng.randint(-999, 999), rng.randint(1, 4000)) for _ in range(200)]
    schema = columns(part=AMOUNT, whole=AMOUNT)
    df = make_df(
        spark, schema, (dict(zip(schema.names, pair, strict=True)) for pair in pairs)
    )
    results = df.select("*", numbers.rounded_percent(df.part, df.whole)).collect()
    for part, whole, result in results:
        exact = 10_000 * Fraction(part) / Fraction(whole)
        rounded = math.floor(abs(exact) + Fraction(1, 2))
        assert result * 100 == (rounded if exact > 0 else -rounded)


def test_rounded_percent_returns_null_for_zero_denominator(spark):
    assert_column_outputs(
        spark, lambda x: numbers.rounded_percent(x + 1, x), {0: None, 1: 200}, AMOUNT
    )


def test_parse_iso_time_drops_utc_offset(spark):
    cases = {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09 02:30:00.123456+03:00": datetime(2025, 3, 9, 2, 30, 0, 123456),
        "2025-03-09T02:30Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-09": datetime(2025, 3, 9),
        "2025-06-30T10:00:00,5": datetime(2025, 6, 30, 10, 0, 0, 500_000),
        "20250630T100000": datetime(2025, 6, 30, 10),
        "20250630T100000.25-0530": datetime(2025, 6, 30, 10, 0, 0, 250_000),
        "2025-06-30T10:00:00+99:99": None,
        "2025-02-30T00:00:00": None,
        "0000-01-01T00:00:00": None,
        "2025": None,
        "today": None,
    }
    assert_column_outputs(spark, times.parse_iso_time, cases)


def test_parse_feed_time_converts_to_utc(spark):
    cases = {
        "Mon, 06 Jan 2025 01:00:00 +0300": datetime(2025, 1, 5, 22),
        "9 mar 2025 02:30 GMT": datetime(2025, 3, 9, 2, 30),
        "Wed, 31 Dec 2025 23:00:00 -0530": datetime(2026, 1, 1, 4, 30),
        "Mon, 06 Jan 2025 01:00:00 +0000 (UTC)": datetime(2025, 1, 6, 1),
        "06 Jan 25 01:00 GMT": datetime(2025, 1, 6, 1),
        "06 Jan 50 01:00 GMT": datetime(1950, 1, 6, 1),
        "2025-06-30T18:42:08Z": datetime(2025, 6, 30, 18, 42, 8),
        "2025-06-30T01:00:00+02:00": datetime(2025, 6, 29, 23),
        "2025-06-30T01:00:00": None,
        "31 Jun 2025 00:00:00 GMT": None,
        "1 Foo 2025 00:00:00 GMT": None,
        "1 Jan 2025 00:00:00 +9900": None,
        "Mon, 01 Jan 0001 00:00:00 +0100": None,
        "soon": None,
    }
    assert_column_outputs(spark, times.parse_feed_time, cases)


def test_epoch_milliseconds_are_read_as_utc(spark):
    cases = {
        1_741_487_400_001: datetime(2025, 3, 9, 2, 30, 0, 1000),
        -1: datetime(1969, 12, 31, 23, 59, 59, 999000),
        2**62: None,
    }
    assert_column_outputs(spark, times.from_epoch_millis, cases, LONG)


def test_day_of_week_starts_on_sunday(spark):
    cases = {datetime(2025, 1, 5): 0, datetime(2025, 1, 11, 23): 6, None: None}
    assert_column_outputs(spark, times.day_of_week, cases, TIMESTAMP)


def test_literal_converts_timezone_aware_datetime_to_utc(spark):
    timestamp = datetime(2025, 3, 9, 5, 30, tzinfo=timezone(timedelta(hours=3)))
    assert spark.range(1).select(times.literal(timestamp)).first()[0] == datetime(
        2025, 3, 9, 2, 30
    )


def test_keyword_sentiment_ignores_case_and_word_boundaries(spark):
    cases = {
        "Tokens RALLY": "positive",
        "Prices crash": "negative",
        "Crash ends the rally": "positive",
        "Lender files for bankruptcy": "positive",
        "Case against a miner": "positive",
        "New\nairdrop": "negative",
        "Quiet market": "neutral",
        "": "neutral",
        None: "neutral",
    }
    assert_column_outputs(spark, labels.keyword_sentiment, cases)


def test_keyword_sentiment_matches_custom_keywords_literally(spark):
    cases = {"РОСТ цен": "positive", "up +5%": "positive", "up 5%": "neutral"}
    assert_column_outputs(
        spark, lambda title: labels.keyword_sentiment(title, ["рост", "+5%"], []), cases
    )


def test_risk_band_thresholds_are_exclusive(spark):
    cases = {Decimal("0.06"): "high", Decimal("0.05"): "medium", Decimal("0.03"): "low"}
    assert_column_outputs(spark, labels.risk_band, cases | {None: "low"}, PERCENT)


def test_upper_case_handles_non_ascii_letters(spark):
    assert_column_outputs(
        spark, text.upper_case, {" ab1z": " AB1Z", "écu": "ÉCU", "": "", None: None}
    )


def test_preview_truncates_by_code_point(spark):
    assert_column_outputs(
        spark, lambda title: text.preview(title, 2), {"🚀🚀🚀": "🚀🚀...", None: "..."}
    )


def test_distinct_terms_normalizes_case_and_whitespace(spark):
    cases = [([" Рынки ", "рынки", "", " ", None, "b"], ["рынки", "b"]), (None, [])]
    assert_column_outputs(
        spark, lambda terms: text.distinct_terms(terms, F.lower), cases, TEXT_ARRAY
    )


def test_only_numbers_outside_strings_are_quoted(spark):
    long_json_template = '{"a": "' + 'x\\" 1, ' * 50_000 + '", "b": %s}'
    cases = {
        '{"a": 1.50, "b": [-2e3 , 0], "c": "3,"}': '{"a": "1.50", "b": ["-2e3" , "0"], "c": "3,"}',
        '{"a": "\\\\", "b": 1}': '{"a": "\\\\", "b": "1"}',
        "{1: 2}": "{1: 2}",
        long_json_template % "1": long_json_template % '"1"',
    }
    assert_column_outputs(spark, json_values.quote_numbers, cases)


def test_get_top_level_string_requires_well_formed_json(spark):
    cases = {
        ' {"k": "v"} ': "v",
        '{"k": "first", "k": "last"}': "last",
        '{"inner": {"k": "v"}}': None,
        '{"k": 7}': None,
        '{"k": "v"': None,
        '{"k": "v", "cut": "of': None,
        '{"k": "v"}}': None,
        '{"k": "v"}]}': None,
        '{"k": "v"}, {"k": "w"}': None,
        '[{"k": "v"}]': None,
        "{'k': 'v'}": None,
        '{"k": "v", "n": NaN}': None,
    }
    assert_column_outputs(
        spark, lambda data: json_values.get_top_level_string(data, "k"), cases
    )


def test_unescape_decodes_html_entities_once(spark):
    cases = {
        "a &amp;amp; b & c": "a &amp; b & c",
        "&nbsp;&#x1F680;&apos;": "\xa0🚀'",
        "&#99999999;": "&#99999999;",
        None: None,
    }
    assert_column_outputs(spark, html.unescape, cases)


def test_sanitize_removes_active_content(spark):
    # The XSS payloads are synthetic test data.
    cases = {
        '<p class="x" onclick="go()">a < b</p>': "<p>a < b</p>",
        "x<SCRIPT>go('</p>')</script >y<style>": "xy",
        '<a href="https://a.example/?p=1" onmouseover="go()">a</a>': (
            '<a href="https://a.example/?p=1">a</a>'
        ),
        '<a href="javascript:go()">a</a>': "<a>a</a>",
        "<img src=x onerror=go()>": "",
        "<img alt='>' src='http://a.example/i.png'>": '<img src="http://a.example/i.png">',
        "<<form>script>go()": "&lt;script>go()",
        "<svg onload=go() <!-- note -->": "&lt;svg onload=go() ",
        None: None,
    }
    assert_column_outputs(spark, html.sanitize, cases)


def test_parse_json_strict_rejects_input_that_breaks_out_of_its_wrapper(spark):
    def parse_open_price(value):
        return json_values.parse_json_strict(value, columns(open=TEXT))["open"]

    assert_column_outputs(
        spark, parse_open_price, {'{"open":1}': "1", '{"open":1},null],"x":[1': None}
    )


def test_get_top_level_fields_reports_types_and_keeps_last_duplicate_key(spark):
    cases = {
        r'{"a": "1", "b": 1, "a": "s\"{", "": ""}': [
            "b number 1",
            'a string s"{',
            " string ",
        ],
        '{"a": {"x": 1, "x": 2}, "b": [], "c": false, "d": null}': [
            *("a object", "b array", "c boolean false", "d null")
        ],
        "{}": [],
    }
    cases |= dict.fromkeys(
        ["[]", '[{"a": 1}]', '"{}"', "null", '{"a": 1} 2', '{"a": "', "{a: 1}"]
    )

    def format_field(field):
        scalar = F.when(~field["json_type"].isin("object", "array"), field["value"])
        return F.concat_ws(" ", field["name"], field["json_type"], scalar)

    assert_column_outputs(
        spark,
        lambda raw_json: F.transform(
            json_values.get_top_level_fields(raw_json), format_field
        ),
        cases,
    )
