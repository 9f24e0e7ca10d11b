SELECT asset, exchange, "interval", ts_open,
    CASE WHEN close > 0 AND lag(close, 1) OVER w > 0 THEN ln(close / lag(close, 1) OVER w) END AS price_momentum_1,
    CASE WHEN close > 0 AND lag(close, 6) OVER w > 0 THEN ln(close / lag(close, 6) OVER w) END AS price_momentum_6
FROM bar_store
WINDOW w AS (PARTITION BY asset, exchange, "interval" ORDER BY ts_open)
