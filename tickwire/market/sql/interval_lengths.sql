-- The accepted intervals with their lengths in minutes.
SELECT *
FROM (VALUES ('1m', 1), ('5m', 5), ('15m', 15), ('1h', 60), ('4h', 240), ('1d', 1440))
    AS lengths (candle_interval, minutes)
