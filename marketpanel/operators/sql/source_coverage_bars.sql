SELECT asset, CAST(count(*) AS BIGINT) AS bars,
    CAST(to_timestamp(min(ts_open)) AT TIME ZONE 'UTC' AS DATE) AS earliest,
    CAST(to_timestamp(max(ts_open)) AT TIME ZONE 'UTC' AS DATE) AS latest
FROM bar_store WHERE exchange = 'binance' AND "interval" = '4h'
GROUP BY asset ORDER BY asset
