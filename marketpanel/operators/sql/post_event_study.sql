WITH b AS (
    SELECT s.asset, s.ts_open, s.close, r.ret_1bar, r.ret_3bar, r.ret_6bar, r.ret_12bar
    FROM bar_store s JOIN ({forward_returns}) r ON r.asset = s.asset AND r.ts_open = s.ts_open
    WHERE s.exchange = 'binance' AND s."interval" = '4h'
), p AS (
    SELECT *, post_ts - 14400 AS known FROM post_store WHERE asset IS NOT NULL
)
SELECT p.platform, p.post_id, p.asset, p.post_ts, b.ts_open AS bar_ts_open, b.close AS price,
    b.ret_1bar, b.ret_3bar, b.ret_6bar, b.ret_12bar
FROM p ASOF LEFT JOIN b ON p.asset = b.asset AND p.known >= b.ts_open
