-- The documents that the default filter keeps.
SELECT seq_no, doc_id, symbol, candle_interval, open_time, close_time, close, quote_asset_volume
FROM candle_docs
WHERE candle_interval IN ('1m', '5m', '1h') AND open_time >= TIMESTAMP '2025-06-30'
