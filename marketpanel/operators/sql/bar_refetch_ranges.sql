WITH bars AS ({ingest_bars_batch}), s AS (
    SELECT asset, exchange, "interval", ts_open,
        CASE "interval" WHEN '1m' THEN 60 WHEN '5m' THEN 300 WHEN '15m' THEN 900
            WHEN '1h' THEN 3600 WHEN '4h' THEN 14400 WHEN '1d' THEN 86400 END AS step,
        lead(ts_open) OVER (PARTITION BY asset, exchange, "interval" ORDER BY ts_open) AS following
    FROM bars
), m AS (
    SELECT asset, exchange, "interval", ts_open,
        unnest(range(ts_open + step, coalesce(following, 1767225600 - step + 1), step)) AS missing
    FROM s WHERE step IS NOT NULL
)
SELECT asset, exchange, "interval", min(missing) AS first_missing, max(missing) AS last_missing, count(*) AS missing_bars
FROM m GROUP BY asset, exchange, "interval", ts_open
