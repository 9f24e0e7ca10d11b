WITH r AS (
    SELECT arrival_seq, asset, exchange, "interval",
        CASE WHEN bar[1] IS NOT NULL THEN CAST(floor(bar[1] / 1000) AS BIGINT) END AS ts_open,
        NOT coalesce(bar IS NOT NULL AND len(bar) >= 6
      AND bar[1] IS NOT NULL AND bar[2] IS NOT NULL AND bar[3] IS NOT NULL
      AND bar[4] IS NOT NULL AND bar[5] IS NOT NULL AND bar[6] IS NOT NULL
      AND "interval" IN ('1m', '5m', '15m', '1h', '4h', '1d'), false) AS missing
    FROM bar_feed
)
SELECT arrival_seq, asset, exchange, "interval", ts_open,
    CASE WHEN missing THEN 'not_null'
         WHEN count(*) FILTER (WHERE NOT missing) OVER (PARTITION BY asset, exchange, "interval", ts_open) > 1
         THEN 'duplicate_key' END AS violation
FROM r
