WITH f AS (
    SELECT * FROM ({dq_zero_volume}) UNION ALL SELECT * FROM ({dq_ohlc_invalid})
    UNION ALL SELECT * FROM ({dq_duplicate_bar}) UNION ALL SELECT * FROM ({dq_price_gap})
    UNION ALL SELECT * FROM ({dq_time_gap}) UNION ALL SELECT * FROM ({dq_zscore_outliers})
)
SELECT asset, ts_open, check_name, max(severity) AS severity, max(detail) AS detail, CAST(1767225600 AS BIGINT) AS logged_at
FROM f GROUP BY asset, ts_open, check_name
UNION ALL
SELECT asset, ts_open, check_name, severity, detail, logged_at
FROM quality_log q ANTI JOIN f USING (asset, ts_open, check_name)
