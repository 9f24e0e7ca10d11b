SELECT arrival_seq, asset, exchange, "interval", fetched_at,
    CASE WHEN bar IS NULL THEN 'bar_missing'
         WHEN len(bar) < 6 THEN 'bar_too_short'
         WHEN bar[1] IS NULL OR bar[2] IS NULL OR bar[3] IS NULL OR bar[4] IS NULL OR bar[5] IS NULL
              OR bar[6] IS NULL THEN 'bar_value_missing'
         WHEN "interval" NOT IN ('1m', '5m', '15m', '1h', '4h', '1d') OR "interval" IS NULL THEN 'unknown_interval'
    END AS reason
FROM bar_feed
WHERE bar IS NULL OR len(bar) < 6
   OR bar[1] IS NULL OR bar[2] IS NULL OR bar[3] IS NULL OR bar[4] IS NULL OR bar[5] IS NULL OR bar[6] IS NULL
   OR "interval" IS NULL OR "interval" NOT IN ('1m', '5m', '15m', '1h', '4h', '1d')
