SELECT asset, ts_open, 'price_gap' AS check_name, 'warn' AS severity,
    'ratio=' || CAST(round(ratio, 2) AS VARCHAR) AS detail
FROM (
    SELECT asset, ts_open,
            close / nullif(lag(close) OVER w, 0) AS ratio,
            round((ts_open - lag(ts_open) OVER w) / 3600.0, 1) AS gap_hours
        FROM bar_store WHERE exchange = 'binance' AND "interval" = '4h'
        WINDOW w AS (PARTITION BY asset ORDER BY ts_open)
) q WHERE ratio > 3 OR ratio < 0.33
