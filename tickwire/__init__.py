"""A Spark warehouse for price candles and news: ingestion, transformation, checks and analytics."""

__version__ = "0.1.0"
