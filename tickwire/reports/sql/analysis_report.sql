-- The number of rows behind each figure.
-- uses: sentiment_examples, latest_news, impact_report_view, table_coverage
-- uses: market_overview, volatility_ranking, label_shares, recent_sentiment_matrix
-- uses: title_length_box, sentiment_return_fit, agreement_summary, candlestick_shapes
-- uses: symbol_summary, symbol_features, feature_correlations, notable_correlations
-- uses: news_per_day, daily_sentiment, leading_symbol_prices, dashboard_summary
SELECT 'sentiment_examples' AS figure, count(*) AS row_count FROM sentiment_examples
UNION ALL SELECT 'latest_news', count(*) FROM latest_news
UNION ALL SELECT 'impact_report_view', count(*) FROM impact_report_view
UNION ALL SELECT 'table_coverage', count(*) FROM table_coverage
UNION ALL SELECT 'market_overview', count(*) FROM market_overview
UNION ALL SELECT 'volatility_ranking', count(*) FROM volatility_ranking
UNION ALL SELECT 'label_shares', count(*) FROM label_shares
UNION ALL SELECT 'recent_sentiment_matrix', count(*) FROM recent_sentiment_matrix
UNION ALL SELECT 'title_length_box', count(*) FROM title_length_box
UNION ALL SELECT 'sentiment_return_fit', count(*) FROM sentiment_return_fit
UNION ALL SELECT 'agreement_summary', count(*) FROM agreement_summary
UNION ALL SELECT 'candlestick_shapes', count(*) FROM candlestick_shapes
UNION ALL SELECT 'symbol_summary', count(*) FROM symbol_summary
UNION ALL SELECT 'symbol_features', count(*) FROM symbol_features
UNION ALL SELECT 'feature_correlations', count(*) FROM feature_correlations
UNION ALL SELECT 'notable_correlations', count(*) FROM notable_correlations
UNION ALL SELECT 'news_per_day', count(*) FROM news_per_day
UNION ALL SELECT 'daily_sentiment', count(*) FROM daily_sentiment
UNION ALL SELECT 'leading_symbol_prices', count(*) FROM leading_symbol_prices
UNION ALL SELECT 'dashboard_summary', count(*) FROM dashboard_summary
