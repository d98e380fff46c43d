"""Generate a synthetic snapshot of edge cases that still conform to the input schemas.

Values are sampled from small pools so that ties and duplicates are common. All malformed JSON and
XML here is deliberately corrupted for the tests.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.support import rows

# The last two sort differently by code point than by UTF-16 code unit.
SYMBOLS = ["AAA", "aaa", "BBB", " BBB", "", "ÉCU", "ｆ", "🚀"]
INTERVALS = ["1m", "1m", "5m", "15m", "1h", "4h", "1d", "3m", "1H", None]
PRICES = ["0", "0.00000001", "1.005", "199.99", "200", "200", "200.01", "-3", "5000.5"]
TITLES = [
    "Tokens RALLY",
    "Prices crash",
    "Crash ends the rally",
    "New airdrop",
    "Lender files for bankruptcy",
    "Quiet market",
    "  padded  ",
    "Обзор рынка 🚀",
    "x" * 79 + "🚀 and more",
    "",
    None,
]
TAGS = ["AAA", " aaa ", "bbb", "écu", "News", "NEWS", "Рынки", "", " ", None]
SOURCES = ["wire.example", "Wire.example", "desk.example", "", None]

# The two ranges cover the New York DST transition (9 March) and the incremental cutoff (10 June).
DAYS = [
    datetime(2025, 3, 5) + timedelta(days=day) for day in (*range(9), *range(75, 104))
]

CANDLE_FIELDS = {
    "symbol": ['"AAA"', '"NEW"', "7", "true", "null", '["AAA"]', '""'],
    "open": [
        "1.123456785",
        '"2.5"',
        "1e2",
        '"n/a"',
        '""',
        "1e12",
        "null",
        "true",
        "[1]",
    ],
    "number_of_trades": ["3", '"4"', "5.0", "12.5", "2147483648", "1e1"],
    "close_time": [
        '"2025-03-09 02:30:00"',
        '"2025-03-09T02:30:00.123456+03:00"',
        '"2025-06-01T00:00:00Z"',
        '"2025-02-30T00:00:00"',
        '"soon"',
        "2025",
    ],
    "unknown": ['{"open": "x"}'],
}
ARTICLE_FIELDS = {
    "title": [
        '"Up \\"7\\", \\u00e9\\n"',
        "404",
        "false",
        '"[not an array"',
        '{"a": 1}',
        "null",
    ],
    "source": ['"desk.example"', "5", "null"],
    "categories": ['["a", "a", null, 3]', "[]", '"Markets"', '"[]"', '[["a"]]', "null"],
    "pub_date": ['"2025-06-01T01:00:00+03:00"', '"last week"', '"2025-06-02"', "null"],
}
NON_OBJECT_JSON = [
    "",
    "null",
    "7",
    '"text"',
    '[{"symbol": "AAA"}]',
    '{"symbol": "AAA"',
    "{} junk",
]

CANDLE_ELEMENTS = [
    None,
    "n/a",
    "",
    "1e2",
    1.5,
    "1000000000000",
    "0.000000005",
    True,
    [1],
]
CANDLE_BODIES = [
    None,
    "",
    "[]",
    "{}",
    "null",
    "[null]",
    "[[]]",
    "[1]",
    "[] junk",
    "<html>",
]

ITEM_ELEMENTS = [
    ["<guid>007</guid>", '<guid isPermaLink="false"> 7 </guid>', "<guid/>", "", ""],
    [
        "<title> A &amp;amp; B </title>",
        "<title><![CDATA[ x < y &amp; rally ]]></title>",
        "<title>&#160;crash&#x1F680;</title>",
        "<title/>",
        "",
    ],
    [
        "<description>&lt;p&gt;text&lt;/p&gt;\n</description>",
        "<image><title>no</title></image>",
    ],
    [
        "<pubDate>Sun, 09 Mar 2025 02:30:00 +0530</pubDate>",
        "<pubDate>9 Mar 2025 02:30 GMT</pubDate>",
        "<pubDate>Mon, 30 Jun 2025 23:00:00 -0500</pubDate>",
        "<pubDate>2025-06-01T10:00:00.5+02:00</pubDate>",
        "<pubDate>2025-06-01T10:00:00Z</pubDate>",
        "<pubDate>2025-06-01T10:00:00</pubDate>",
        "<pubDate>30 Feb 2025 00:00:00 GMT</pubDate>",
        "<pubDate>3 Foo 2025 00:00:00 GMT</pubDate>",
        "",
    ],
    ["<category>a</category><category/><category> a </category>", ""],
]
FEED_BODIES = [
    None,
    "",
    "<rss/>",
    "<rss><channel/></rss>",
    "<other><channel><item><guid>x</guid></item></channel></other>",
    "<feed><entry><id>atom</id></entry></feed>",
    "<!-- note --><rss><channel><item/></channel></rss><!-- note -->\n",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every snapshot table, keyed by table name."""
    rng = Random(seed)
    candles = _generate_candles(rng)
    articles = _generate_articles(rng)
    raw_candles = _generate_envelopes(
        rng, "candle", rows.candle_json, CANDLE_FIELDS, candles
    )
    raw_articles = _generate_envelopes(
        rng, "news", rows.article_json, ARTICLE_FIELDS, articles
    )
    labels = ["positive", "negative", "neutral", "Positive", None]
    return {
        "candles": candles,
        "articles": articles,
        "raw_candles": raw_candles,
        "raw_articles": raw_articles,
        "candle_docs": _generate_documents(
            rng, map(_to_candle_document, candles[:60]), raw_candles
        ),
        "article_docs": _generate_documents(rng, articles[:60], raw_articles),
        "candle_payloads": _generate_payloads(
            rng, rows.candle_payload, _generate_candle_body
        ),
        "feed_payloads": _generate_payloads(
            rng, rows.feed_payload, _generate_feed_body
        ),
        "headline_labels": [
            {"news_id": f"news-{i}", "label": rng.choice(labels)} for i in range(150)
        ],
        "check_results": _generate_check_results(rng),
        "mixed_feed_payloads": _generate_payloads(
            rng, rows.feed_payload, _generate_feed_body
        ),
    }


def _random_load_time(rng: Random, day: datetime) -> datetime:
    return day + timedelta(days=rng.choice([1, 1, 1, 2, 20]), hours=rng.choice([0, 6]))


def _inject_nulls(rng: Random, row: dict, never_null: int) -> dict:
    return row | {name: None for name in list(row)[never_null:] if rng.random() < 0.03}


def _generate_candles(rng: Random) -> list[dict]:
    candles = []
    for _ in range(1500):
        day = rng.choice(DAYS)
        open_time = day + timedelta(minutes=rng.choice([0, 0, 1, 60, 150, 150.5, 1439]))
        candle = rows.make_candle(
            open_time,
            rng.choice(PRICES),
            rng.choice(PRICES),
            symbol=rng.choice(SYMBOLS + ["AAA"] * 4),
            candle_interval=rng.choice(INTERVALS),
            close_time=open_time + timedelta(minutes=rng.choice([0, 60])),
            process_at=_random_load_time(rng, day),
            high_price=rng.choice(PRICES),
            low_price=rng.choice(PRICES),
            volume=rng.choice(["0", "1", "2.5", "999999999999.99999999"]),
            quote_asset_volume=rng.choice(["7", "-1", "100000", None]),
            number_of_trades=rng.choice([0, 2**31 - 1, None]),
        )
        candles.append(_inject_nulls(rng, candle, never_null=3))
    for day in DAYS:
        price_change = rng.choice([-2, -1, 0, 1, 3])
        close_prices = {
            "LEAD": 100 + price_change,
            "ECHO": 100 + 2 * price_change,
            "ANTI": 100 - price_change,
            "FLAT": 100,
        }
        close_prices["TICK"] = rng.choice(["100", "100", "100.01"])
        candles += [
            rows.make_candle(day, 100, close, symbol=symbol)
            for symbol, close in close_prices.items()
        ]
    candles.append(
        rows.make_candle(datetime(2023, 12, 31), symbol="ONCE", process_at=DAYS[-1])
    )
    return [row | {"candle_id": f"candle-{i}"} for i, row in enumerate(candles)]


def _generate_articles(rng: Random) -> list[dict]:
    articles = []
    for _ in range(400):
        day = rng.choice(DAYS[2:] + [DAYS[-1] + timedelta(days=3)])
        article = rows.make_article(
            rng.choice(TITLES),
            day + timedelta(minutes=rng.choice([0, 60, 150, 1439])),
            news_id=f"news-{rng.randrange(300)}",
            guid=rng.choice(["007", "a", "b"]),
            link="https://wire.example/story",
            process_at=_random_load_time(rng, day),
            source=rng.choice(SOURCES),
            categories=rng.choices(TAGS, k=rng.randrange(4)),
            created_at=day + timedelta(microseconds=rng.randrange(1000)),
        )
        articles.append(_inject_nulls(rng, article, never_null=3))
    return articles + rng.choices(articles, k=40)


def _generate_envelopes(
    rng: Random,
    id_prefix: str,
    build_json,
    field_variants: dict,
    staged_rows: list[dict],
) -> list[dict]:
    high_water_mark = max(row["process_at"] for row in staged_rows)
    envelopes = []
    for id_number in rng.sample(range(2 * len(staged_rows)), 250):
        values = {
            key: json.dumps(value)
            for key, value in build_json(rng.choice(DAYS)).items()
        }
        values |= {
            key: rng.choice(field_variants[key])
            for key in field_variants
            if rng.random() < 0.25
        }
        data = (
            "{" + ", ".join(f'"{key}": {value}' for key, value in values.items()) + "}"
        )
        load_time = high_water_mark + timedelta(hours=rng.choice([-6, 0, 6, 6, 12]))
        data = rng.choice(NON_OBJECT_JSON) if rng.random() < 0.1 else data
        envelopes.append(rows.envelope(data, load_time, id=f"{id_prefix}-{id_number}"))
    return envelopes


def _to_candle_document(candle: dict) -> dict:
    document = {name.removesuffix("_price"): value for name, value in candle.items()}
    is_polled = (candle["symbol"], candle["candle_interval"]) == ("AAA", "1m")
    return document | {"open_time": rows.START} if is_polled else document


def _generate_documents(rng: Random, contents, raw_rows: list[dict]) -> list[dict]:
    doc_ids = [
        None,
        "",
        *(row["id"] for row in raw_rows[:10]),
        *(f"doc-{n}" for n in range(20)),
    ]
    return [
        content | {"seq_no": seq_no, "doc_id": rng.choice(doc_ids)}
        for seq_no, content in enumerate(contents)
    ]


def _generate_payloads(rng: Random, build_payload, generate_body) -> list[dict]:
    payloads = [
        build_payload(
            payload_id,
            generate_body(rng),
            http_status=rng.choice([200] * 8 + [500, None]),
            fetched_at=rows.time_at(days=1, hours=rng.randrange(5)),
            symbol=rng.choice(["aaa", "AAA", " aaa", "écu"]),
        )
        for payload_id in range(90)
    ]
    return payloads + rng.choices(payloads, k=10)


def _generate_candle_body(rng: Random) -> str | None:
    arrays = [
        rows.make_candle_array(rng.randrange(30), rng.choice(PRICES)) for _ in range(5)
    ]
    if rng.random() < 0.3:
        arrays[-1][rng.choice([1, 8, 10, 11])] = rng.choice(CANDLE_ELEMENTS)
    arrays[0] = arrays[0][: rng.choice([12] * 8 + [11, 10])]
    body = json.dumps(arrays, indent=rng.choice([None, 1]))
    return rng.choice([body] * 7 + [body[:-9], *rng.choices(CANDLE_BODIES, k=2)])


def _generate_feed_body(rng: Random) -> str | None:
    def generate_item() -> str:
        link = rng.choice(
            ["", f"<link>https://wire.example/{rng.randrange(40)}</link>"]
        )
        return link + "".join(map(rng.choice, ITEM_ELEMENTS))

    items = [generate_item() for _ in range(rng.choice([0, 1, 4, 4, 55]))]
    body = rows.make_rss_feed(*items)
    malformed_bodies = [
        body[:-40],
        body + "junk",
        body + "<rss/>",
        rows.make_rss_feed("<title>a & b</title>", *items),
    ]
    return rng.choice([body] * 10 + malformed_bodies + rng.choices(FEED_BODIES, k=4))


def _generate_check_results(rng: Random) -> list[dict]:
    results = [
        {
            "result_id": result_id,
            "run_id": result_id // 10,
            "detected_at": rows.NOW - timedelta(hours=rng.choice([0, 1, 1, 24, 25])),
            "table_name": rng.choice(["candles", "Candles"]),
            "column_name": rng.choice(["symbol", "", None]),
            "check_name": "not_null",
            "severity": "error",
            "status": rng.choice(["pass", "warn", "fail", "error", "skipped"]),
            "failures": rng.choice([0, 3, None]),
        }
        for result_id in range(60)
    ]
    return results + rng.choices(results, k=10)
