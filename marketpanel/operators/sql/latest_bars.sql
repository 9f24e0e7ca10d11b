SELECT asset, exchange, "interval", ts_open, ts_close, open, high, low, close, volume, volume_usd, trade_count, ingested_at FROM bar_store
QUALIFY row_number() OVER (PARTITION BY asset ORDER BY ts_open DESC, exchange, "interval") = 1
