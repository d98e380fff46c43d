"""The warehouse's data quality suite. Failed checks stop a refresh; monitors only warn."""

from tickwire.functions.labels import AGREEMENT_LABELS, SENTIMENTS, TRENDS
from tickwire.market.bars import PRICE_COLUMNS
from tickwire.market.series import INTERVAL_MINUTES
from tickwire.quality.anomalies import Monitor, ProfileMonitor, RowCountMonitor
from tickwire.quality.checks import AcceptedValues, Check, NotNull, Relationship, Unique

# The primary key column of each table.
ID_COLUMNS = {
    "raw_candles": "id",
    "raw_articles": "id",
    "candles": "candle_id",
    "articles": "news_id",
    "enriched_news": "news_id",
    "market_overview": "symbol",
}

# The columns that must never be null.
REQUIRED_COLUMNS = {
    "raw_candles": ("id", "process_at", "data"),
    "raw_articles": ("id", "process_at", "data"),
    "candles": (
        "candle_id",
        "symbol",
        "candle_interval",
        "open_time",
        "close_time",
        *PRICE_COLUMNS,
        "volume",
        "process_at",
    ),
    "articles": (
        "news_id",
        "guid",
        "source",
        "title",
        "link",
        "pub_date",
        "process_at",
    ),
    "daily_bars": ("symbol", "trade_date", "daily_open", "daily_close", "daily_volume"),
    "enriched_news": ("news_id", "pub_date", "sentiment"),
    "market_overview": ("symbol", "current_price", "trend_indicator"),
    "news_impact": ("analysis_date",),
}

CHECKS: tuple[Check, ...] = (
    *(
        NotNull(table, column)
        for table, names in REQUIRED_COLUMNS.items()
        for column in names
    ),
    *(Unique(table, column) for table, column in ID_COLUMNS.items()),
    AcceptedValues("candles", "candle_interval", tuple(INTERVAL_MINUTES)),
    AcceptedValues("enriched_news", "sentiment", SENTIMENTS),
    AcceptedValues("market_overview", "trend_indicator", TRENDS),
    AcceptedValues("news_impact", "sentiment_price_correlation", AGREEMENT_LABELS),
    Relationship("daily_bars", "symbol", parent="candles"),
)

MONITORS: tuple[Monitor, ...] = (
    RowCountMonitor("candles", "process_at"),
    ProfileMonitor("candles", "process_at"),
    ProfileMonitor("candles", "process_at", "open_price"),
    ProfileMonitor("candles", "process_at", "volume"),
    RowCountMonitor("articles", "process_at"),
    RowCountMonitor("articles", "process_at", ("source",)),
    RowCountMonitor("daily_bars", "trade_date"),
    ProfileMonitor("daily_bars", "trade_date"),
    RowCountMonitor("enriched_news", "pub_date_only"),
    RowCountMonitor("enriched_news", "process_at", ("source", "sentiment")),
)
