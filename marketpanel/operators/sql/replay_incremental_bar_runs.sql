WITH RECURSIVE recs AS (
    SELECT *, CAST(floor(fetched_at / 3600) AS BIGINT) AS run FROM bar_feed
), runs AS (
    SELECT run, max(fetched_at) AS run_now, row_number() OVER (ORDER BY run) AS step FROM recs GROUP BY run
), bars AS (
    SELECT r.asset, r.exchange, r."interval",
        CAST(floor(r.bar[1] / 1000) AS BIGINT) AS ts_open,
        CAST(floor(r.bar[1] / 1000) AS BIGINT) + CASE r."interval" WHEN '1m' THEN 60 WHEN '5m' THEN 300 WHEN '15m' THEN 900
            WHEN '1h' THEN 3600 WHEN '4h' THEN 14400 WHEN '1d' THEN 86400 END - 1 AS ts_close,
        r.bar[2] AS open, r.bar[3] AS high, r.bar[4] AS low, r.bar[5] AS close, r.bar[6] AS volume,
        r.bar[5] * r.bar[6] AS volume_usd, CAST(NULL AS BIGINT) AS trade_count, CAST(u.run_now AS BIGINT) AS ingested_at,
        r.arrival_seq, u.step, u.run_now
    FROM recs r JOIN runs u ON r.run = u.run
    WHERE r.bar IS NOT NULL AND len(r.bar) >= 6 AND r.bar[1] IS NOT NULL AND r.bar[2] IS NOT NULL
      AND r.bar[3] IS NOT NULL AND r.bar[4] IS NOT NULL AND r.bar[5] IS NOT NULL AND r.bar[6] IS NOT NULL
      AND r."interval" IN ('1m', '5m', '15m', '1h', '4h', '1d')
), tbl(step, asset, exchange, "interval", ts_open, ts_close, open, high, low, close, volume, volume_usd,
       trade_count, ingested_at) AS (
    SELECT CAST(0 AS BIGINT), asset, exchange, "interval", ts_open, ts_close, open, high, low, close, volume, volume_usd, trade_count, ingested_at FROM bar_store
    UNION ALL
    SELECT * FROM (
        WITH cur AS (SELECT * FROM tbl),
        nxt AS (SELECT min(step) AS s FROM bars WHERE step > (SELECT max(step) FROM cur)),
        cursor AS (SELECT asset, exchange, "interval", max(ts_open) AS last_ts FROM cur GROUP BY ALL),
        kept AS (
            SELECT b.* FROM bars b LEFT JOIN cursor c
              ON b.asset = c.asset AND b.exchange = c.exchange AND b."interval" = c."interval"
            WHERE b.step = (SELECT s FROM nxt)
              AND ((c.last_ts IS NULL AND b.ts_open >= b.run_now - 2592000) OR b.ts_open > c.last_ts)
            QUALIFY row_number() OVER (PARTITION BY b.asset, b.exchange, b."interval", b.ts_open
                                       ORDER BY b.arrival_seq DESC) = 1
        )
        SELECT (SELECT s FROM nxt), c.asset, c.exchange, c."interval", c.ts_open, c.ts_close, c.open, c.high, c.low, c.close, c.volume, c.volume_usd, c.trade_count, c.ingested_at FROM cur c
        WHERE (SELECT s FROM nxt) IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM kept k WHERE k.asset = c.asset AND k.exchange = c.exchange
              AND k."interval" = c."interval" AND k.ts_open = c.ts_open)
        UNION ALL
        SELECT (SELECT s FROM nxt), asset, exchange, "interval", ts_open, ts_close, open, high, low, close, volume, volume_usd, trade_count, ingested_at FROM kept
    ) step_rows
)
SELECT asset, exchange, "interval", ts_open, ts_close, open, high, low, close, volume, volume_usd, trade_count, ingested_at FROM tbl WHERE step = (SELECT max(step) FROM tbl)
