WITH m AS (
    SELECT *,
            CASE WHEN volume_usd > 0 THEN ln(volume_usd) END AS log_volume,
            (high - low) / nullif(open, 0) AS bar_range,
            CASE WHEN close > 0 AND lag(close, 1) OVER w > 0 THEN ln(close / lag(close, 1) OVER w) END AS price_momentum_1,
            CASE WHEN close > 0 AND lag(close, 6) OVER w > 0 THEN ln(close / lag(close, 6) OVER w) END AS price_momentum_6
        FROM bar_store WHERE exchange = 'binance' AND "interval" = '4h'
        WINDOW w AS (PARTITION BY asset ORDER BY ts_open)
)
SELECT asset, ts_open,
    CASE WHEN count(price_momentum_1) OVER v = 6 THEN stddev_samp(price_momentum_1) OVER v END AS realized_vol_6
FROM m
WINDOW v AS (PARTITION BY asset ORDER BY ts_open ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
