-- Each symbol with all that chains of correlations above 0.8 lead to.
-- uses: daily_bars, correlated_symbol_pairs
WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS source, unnest([symbol_b, symbol_a]) AS target
    FROM correlated_symbol_pairs
    WHERE r > 0.8
),
reachable AS (
    SELECT DISTINCT symbol, symbol AS reached FROM daily_bars
    UNION
    SELECT symbol, target FROM reachable JOIN links ON source = reached
)
SELECT
    symbol,
    min(reached) AS group_symbol,
    count(*) AS group_size,
    (SELECT count(*) FROM links WHERE source = symbol) AS link_count
FROM reachable
GROUP BY symbol
