-- The market mart, the most recently traded first, under reporting names.
-- uses: market_overview
SELECT
    row_number() OVER (ORDER BY last_update_date DESC, symbol) AS position,
    last_update_date AS report_date,
    * EXCLUDE (last_update_date, volume_24h, trades_24h, daily_change_pct),
    volume_24h AS total_volume,
    trades_24h
FROM market_overview
