SELECT asset, exchange, "interval", max(ts_open) AS last_ts FROM bar_store GROUP BY asset, exchange, "interval"
