"""Market data analytics: daily bars, trends, chart patterns and cross-symbol correlations."""
