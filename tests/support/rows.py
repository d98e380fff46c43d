"""Test data builders. Each row builder returns a valid row with defaults that tests can override."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from tickwire.schemas import INPUT_SCHEMAS

START = datetime(2025, 1, 1)
NOW = datetime(2025, 7, 1)

_id_counter = count(1)


def time_at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return ``START`` plus the given offset."""
    return START + timedelta(days=days, **timedelta_kwargs)


def make_candle(
    open_time: datetime | None = START, open_price=100, close_price=100, **overrides
) -> dict:
    base_time = open_time or START
    return {
        "candle_id": f"candle-{next(_id_counter):06d}",
        "process_at": base_time + timedelta(hours=6),
        "processed_dttm": base_time + timedelta(hours=6),
        "symbol": "AAA",
        "candle_interval": "1h",
        "open_time": open_time,
        "close_time": base_time + timedelta(hours=1, milliseconds=-1),
        "open_price": open_price,
        "high_price": 200,
        "low_price": 50,
        "close_price": close_price,
        "volume": 10,
        "quote_asset_volume": 1000,
        "number_of_trades": 5,
    } | overrides


def make_article(
    title: str | None = "Quiet market", pub_date=START, **overrides
) -> dict:
    id_number = next(_id_counter)
    load_time = (pub_date or START) + timedelta(hours=6)
    return {
        "news_id": f"news-{id_number:06d}",
        "process_at": load_time,
        "processed_dttm": load_time,
        "guid": f"guid-{id_number}",
        "source": "wire.example",
        "title": title,
        "link": f"https://wire.example/{id_number}",
        "description": "<p>Text</p>",
        "pub_date": pub_date,
        "categories": [],
    } | overrides


def envelope(data: dict | str, process_at: datetime = START, **overrides) -> dict:
    json_text = data if isinstance(data, str) else json.dumps(data)
    return {
        "id": f"raw-{next(_id_counter):06d}",
        "process_at": process_at,
        "data": json_text,
    } | overrides


def candle_json(open_time: datetime = START, **overrides) -> dict:
    return {
        "symbol": "AAA",
        "interval": "1h",
        "open_time": open_time.isoformat(),
        "close_time": (open_time + timedelta(minutes=59)).isoformat(),
        "open": 100,
        "high": 120,
        "low": 90,
        "close": 110,
        "volume": 10,
    } | overrides


def article_json(pub_date: datetime = START, **overrides) -> dict:
    text_fields = {
        "guid": "g",
        "source": "wire.example",
        "title": "Tokens rally",
        "link": "l",
    }
    return text_fields | {"pub_date": pub_date.isoformat()} | overrides


def make_candle_array(minute: int = 0, close: object = "104.0") -> list:
    open_time_ms = 1_735_689_600_000 + minute * 60_000
    return [
        open_time_ms,
        "100.0",
        "105",
        "99",
        close,
        "10",
        open_time_ms + 59_999,
        "1000",
        5,
        "4",
        "400",
        "0",
    ]


def candle_payload(payload_id: int, body: list | str | None, **overrides) -> dict:
    return {
        "payload_id": payload_id,
        "symbol": "aaa",
        "candle_interval": "1m",
        "row_limit": 100,
        "fetched_at": time_at(days=1, hours=payload_id),
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, list) else body,
    } | overrides


def make_rss_feed(*items: str) -> str:
    items_xml = "".join(f"<item>{item}</item>" for item in items)
    return f'<?xml version="1.0"?>\n<rss version="2.0"><channel>{items_xml}</channel></rss>'


def feed_payload(payload_id: int, body: str | None, **overrides) -> dict:
    return {
        "payload_id": payload_id,
        "source": "wire.example",
        "fetched_at": time_at(days=1, hours=payload_id),
        "http_status": 200,
        "body": body,
    } | overrides


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table. Missing columns are null, and decimals may be numbers or strings."""
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    typed_rows = [
        {
            k: Decimal(str(v)) if k in decimal_columns and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a StructType or the name of an input table."""
    schema = INPUT_SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_landing_file(directory: Path, table: str, rows: Iterable[dict]) -> str:
    """Atomically write the rows to a new Parquet file in a landing directory."""
    directory.mkdir(parents=True, exist_ok=True)
    temp_path = directory / "_landing"
    pq.write_table(make_arrow_table(rows, INPUT_SCHEMAS[table]), temp_path)
    temp_path.rename(directory / f"{next(_id_counter)}.parquet")
    return str(directory)


def write_snapshot(directory: Path, **tables: Iterable[dict]) -> str:
    """Write a snapshot of all input tables, leaving unspecified tables empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def read_snapshot_rows(snapshot: str, table: str) -> list[dict]:
    """Read the rows of a snapshot table without Spark."""
    return pq.read_table(f"{snapshot}/{table}.parquet").to_pylist()
