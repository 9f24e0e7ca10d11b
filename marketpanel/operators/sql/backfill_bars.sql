SELECT asset, exchange, "interval", ts_open, ts_close, open, high, low, close, volume, volume_usd, trade_count, ingested_at, arrival_seq FROM (
    SELECT asset, exchange, "interval",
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
      AND "interval" IN ('1m', '5m', '15m', '1h', '4h', '1d')
) b
WHERE ts_open >= 1735689600
