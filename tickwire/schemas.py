"""Schema definitions for all tables. All timestamps are ``timestamp_ntz`` values in UTC."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(20, 8)
AMOUNT_SUM = DecimalType(30, 8)
AMOUNT_CHANGE = DecimalType(22, 8)
MEAN_PRICE = DecimalType(15, 2)
PERCENT = DecimalType(28, 2)
SHARE = DecimalType(5, 2)


def columns(**column_types: DataType) -> StructType:
    """Build a schema from the given column names and types, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas, in order."""
    return StructType([field for schema in schemas for field in schema])


AUDIT_COLUMNS = columns(processed_dttm=TIMESTAMP)

CANDLE_PAYLOADS = columns(
    payload_id=LONG,
    symbol=TEXT,
    candle_interval=TEXT,
    row_limit=INT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=TEXT,
)
FEED_PAYLOADS = columns(
    payload_id=LONG, source=TEXT, fetched_at=TIMESTAMP, http_status=INT, body=TEXT
)

_CANDLE_WINDOW = columns(
    symbol=TEXT, candle_interval=TEXT, open_time=TIMESTAMP, close_time=TIMESTAMP
)
_CANDLE_ACTIVITY = columns(
    volume=AMOUNT,
    quote_asset_volume=AMOUNT,
    number_of_trades=INT,
    taker_buy_base_asset_volume=AMOUNT,
    taker_buy_quote_asset_volume=AMOUNT,
    created_at=TIMESTAMP,
)
_ARTICLE_TEXT_FIELDS = columns(
    guid=TEXT, source=TEXT, title=TEXT, link=TEXT, description=TEXT
)
_ARTICLE = concat_schemas(
    _ARTICLE_TEXT_FIELDS,
    columns(pub_date=TIMESTAMP, categories=TEXT_ARRAY, created_at=TIMESTAMP),
)

CANDLE_DOCS = concat_schemas(
    columns(seq_no=LONG, doc_id=TEXT),
    _CANDLE_WINDOW,
    columns(open=AMOUNT, high=AMOUNT, low=AMOUNT, close=AMOUNT),
    _CANDLE_ACTIVITY,
)
ARTICLE_DOCS = concat_schemas(columns(seq_no=LONG, doc_id=TEXT), _ARTICLE)

ENVELOPES = columns(id=TEXT, process_at=TIMESTAMP, data=TEXT)

CANDLES = concat_schemas(
    columns(candle_id=TEXT, process_at=TIMESTAMP),
    AUDIT_COLUMNS,
    _CANDLE_WINDOW,
    columns(open_price=AMOUNT, high_price=AMOUNT, low_price=AMOUNT, close_price=AMOUNT),
    _CANDLE_ACTIVITY,
)
ARTICLES = concat_schemas(
    columns(news_id=TEXT, process_at=TIMESTAMP), AUDIT_COLUMNS, _ARTICLE
)

DAILY_BARS = columns(
    symbol=TEXT,
    trade_date=DATE,
    daily_open=AMOUNT,
    daily_high=AMOUNT,
    daily_low=AMOUNT,
    daily_close=AMOUNT,
    daily_volume=AMOUNT_SUM,
    daily_quote_volume=AMOUNT_SUM,
    daily_trades_count=LONG,
    candles_count=LONG,
    price_change_pct=PERCENT,
    price_change_abs=AMOUNT_CHANGE,
)

# Sort key for candles within a day, in order of precedence.
CANDLE_SORT_KEY = columns(
    open_time=TIMESTAMP,
    close_time=TIMESTAMP,
    process_at=TIMESTAMP,
    open_price=AMOUNT,
    close_price=AMOUNT,
)
PARTIAL_BARS = columns(
    symbol=TEXT,
    trade_date=DATE,
    first_candle=CANDLE_SORT_KEY,
    last_candle=CANDLE_SORT_KEY,
    daily_high=AMOUNT,
    daily_low=AMOUNT,
    daily_volume=AMOUNT_SUM,
    daily_quote_volume=AMOUNT_SUM,
    daily_trades_count=LONG,
    candles_count=LONG,
)

ENRICHED_NEWS = concat_schemas(
    columns(news_id=TEXT),
    _ARTICLE_TEXT_FIELDS,
    columns(
        pub_date=TIMESTAMP,
        pub_date_only=DATE,
        categories=TEXT_ARRAY,
        created_at=TIMESTAMP,
        process_at=TIMESTAMP,
        pub_hour=INT,
        pub_day_of_week=INT,
        title_length=INT,
        description_length=INT,
        categories_count=INT,
        sentiment=TEXT,
    ),
)
SENTIMENT_COUNTS = columns(
    news_date=DATE, news_count=LONG, positive_news=LONG, negative_news=LONG
)

MARKET_OVERVIEW = columns(
    symbol=TEXT,
    last_update_date=DATE,
    current_price=AMOUNT,
    volume_24h=AMOUNT_SUM,
    trades_24h=LONG,
    daily_change_pct=PERCENT,
    ma_7d=MEAN_PRICE,
    ma_30d=MEAN_PRICE,
    volatility_7d=PERCENT,
    trend_indicator=TEXT,
)
NEWS_IMPACT = columns(
    analysis_date=DATE,
    symbol=TEXT,
    news_count=LONG,
    positive_news=LONG,
    negative_news=LONG,
    sentiment_score=LONG,
    positive_ratio=SHARE,
    price_change_pct=PERCENT,
    daily_volume=AMOUNT_SUM,
    sentiment_price_correlation=TEXT,
)

HEADLINE_LABELS = columns(news_id=TEXT, label=TEXT)
RETURN_COEFFICIENTS = columns(
    symbol=TEXT,
    training_count=LONG,
    intercept=DOUBLE,
    sentiment_weight=DOUBLE,
    change_weight=DOUBLE,
)

PAYLOAD_IDS = columns(landing=TEXT, payload_id=LONG)
INGEST_LOG = concat_schemas(
    columns(kind=TEXT),
    PAYLOAD_IDS,
    columns(
        status=TEXT,
        fetched=LONG,
        added=LONG,
        skipped=LONG,
        cut=LONG,
        is_malformed=BOOLEAN,
    ),
)
PAYLOAD_STATUS = columns(landing=TEXT, status=TEXT, reason=TEXT)
REJECTED_DOCUMENTS = columns(
    digest=TEXT, process_at=TIMESTAMP, file=TEXT, data=TEXT, reason=TEXT
)
REJECTED_ENVELOPES = columns(
    table_name=TEXT,
    id=TEXT,
    field_name=TEXT,
    process_at=TIMESTAMP,
    data=TEXT,
    reason=TEXT,
)
FAILED_CHECKS = columns(failed_checks=TEXT_ARRAY)

CHECK_KEY = columns(table_name=TEXT, column_name=TEXT, check_name=TEXT)
CHECK_OUTCOMES = concat_schemas(
    CHECK_KEY, columns(severity=TEXT, status=TEXT, failures=LONG)
)
CHECK_RESULTS = concat_schemas(
    columns(result_id=LONG, run_id=LONG, detected_at=TIMESTAMP), CHECK_OUTCOMES
)
METRIC_HISTORY = concat_schemas(
    columns(metric_id=TEXT, detected_at=TIMESTAMP),
    CHECK_KEY,
    columns(
        metric=TEXT,
        dimensions=TEXT_ARRAY,
        bucket_date=DATE,
        metric_value=DOUBLE,
        history_mean=DOUBLE,
        z_score=DOUBLE,
        is_anomaly=BOOLEAN,
    ),
)
ALERTS = concat_schemas(
    columns(metric_id=TEXT, raised_at=TIMESTAMP),
    CHECK_KEY,
    columns(
        metric=TEXT,
        dimensions=TEXT_ARRAY,
        bucket_date=DATE,
        observed=DOUBLE,
        history_mean=DOUBLE,
    ),
)
QUALITY_REPORT = concat_schemas(
    CHECK_KEY,
    columns(
        result_count=LONG,
        passed=LONG,
        warned=LONG,
        failed=LONG,
        errored=LONG,
        total_failures=LONG,
        last_status=TEXT,
        last_detected_at=TIMESTAMP,
    ),
)

# Schemas of the tables that can be loaded externally, from landing files or a snapshot.
INPUT_SCHEMAS = {
    "candle_payloads": CANDLE_PAYLOADS,
    "feed_payloads": FEED_PAYLOADS,
    "mixed_feed_payloads": FEED_PAYLOADS,
    "candle_docs": CANDLE_DOCS,
    "article_docs": ARTICLE_DOCS,
    "raw_candles": ENVELOPES,
    "raw_articles": ENVELOPES,
    "candles": CANDLES,
    "articles": ARTICLES,
    "headline_labels": HEADLINE_LABELS,
    "check_results": CHECK_RESULTS,
}
