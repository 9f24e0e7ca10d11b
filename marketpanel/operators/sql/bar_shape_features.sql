SELECT asset, exchange, "interval", ts_open,
    CASE WHEN volume_usd > 0 THEN ln(volume_usd) END AS log_volume,
    (high - low) / nullif(open, 0) AS bar_range
FROM bar_store
