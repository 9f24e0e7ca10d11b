WITH b AS (
    SELECT * FROM (SELECT asset, exchange, "interval",
        CAST(floor(bar[1] / 1000) AS BIGINT) AS ts_open,
        CAST(floor(bar[1] / 1000) AS BIGINT) + CASE "interval" WHEN '1m' THEN 60 WHEN '5m' THEN 300 WHEN '15m' THEN 900
        WHEN '1h' THEN 3600 WHEN '4h' THEN 14400 WHEN '1d' THEN 86400 END - 1 AS ts_close,
        bar[2] AS open, bar[3] AS high, bar[4] AS low, bar[5] AS close, bar[6] AS volume,
        bar[5] * bar[6] AS volume_usd, CAST(NULL AS BIGINT) AS trade_count,
        CAST(1767225600 AS BIGINT) AS ingested_at, arrival_seq, fetched_at
    FROM bar_feed
    WHERE bar IS NOT NULL AND len(bar) >= 6
      AND bar[1] IS NOT NULL AND bar[2] IS NOT NULL AND bar[3] IS NOT NULL
      AND bar[4] IS NOT NULL AND bar[5] IS NOT NULL AND bar[6] IS NOT NULL
      AND "interval" IN ('1m', '5m', '15m', '1h', '4h', '1d')) n
    QUALIFY row_number() OVER (PARTITION BY asset, exchange, "interval", ts_open ORDER BY arrival_seq DESC) = 1
), f AS (
    SELECT *,
            CASE WHEN volume_usd > 0 THEN ln(volume_usd) END AS log_volume,
            (high - low) / nullif(open, 0) AS bar_range,
            CASE WHEN close > 0 AND lag(close, 1) OVER w > 0 THEN ln(close / lag(close, 1) OVER w) END AS price_momentum_1,
            CASE WHEN close > 0 AND lag(close, 6) OVER w > 0 THEN ln(close / lag(close, 6) OVER w) END AS price_momentum_6
        FROM b WHERE exchange = 'binance' AND "interval" = '4h'
        WINDOW w AS (PARTITION BY asset ORDER BY ts_open)
)
SELECT asset, ts_open, open, high, low, close, volume, volume_usd,
    CAST(NULL AS DOUBLE) AS ret_1bar, CAST(NULL AS DOUBLE) AS ret_3bar, CAST(NULL AS DOUBLE) AS ret_6bar,
    CAST(NULL AS DOUBLE) AS ret_12bar, log_volume, price_momentum_1, price_momentum_6,
    CAST(NULL AS DOUBLE) AS realized_vol_6, bar_range, CAST(NULL AS BIGINT) AS post_count,
    CAST(NULL AS DOUBLE) AS sentiment_mean, CAST(NULL AS DOUBLE) AS sentiment_weighted,
    CAST(NULL AS DOUBLE) AS sentiment_velocity_1, CAST(NULL AS DOUBLE) AS sentiment_velocity_3,
    CAST(NULL AS DOUBLE) AS sentiment_velocity_6, CAST(NULL AS DOUBLE) AS sentiment_accel_1,
    CAST(NULL AS DOUBLE) AS bull_ratio, CAST(NULL AS DOUBLE) AS bear_ratio, CAST(NULL AS DOUBLE) AS controversy_score,
    true AS has_price, false AS has_sentiment, CAST(NULL AS VARCHAR) AS sentiment_quality,
    CAST(1767225600 AS BIGINT) AS updated_at
FROM f
