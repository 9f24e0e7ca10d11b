WITH pr AS (
    SELECT * FROM bar_store WHERE exchange = 'binance' AND "interval" = '4h'
)
SELECT p.asset, p.ts_open,
    (SELECT CASE WHEN b.close > 0 AND p.close > 0 AND b.ts_close < 1767225600 THEN ln(b.close / p.close) END FROM pr b WHERE b.asset = p.asset AND b.ts_open = p.ts_open + 14400) AS ret_1bar, (SELECT CASE WHEN b.close > 0 AND p.close > 0 AND b.ts_close < 1767225600 THEN ln(b.close / p.close) END FROM pr b WHERE b.asset = p.asset AND b.ts_open = p.ts_open + 43200) AS ret_3bar, (SELECT CASE WHEN b.close > 0 AND p.close > 0 AND b.ts_close < 1767225600 THEN ln(b.close / p.close) END FROM pr b WHERE b.asset = p.asset AND b.ts_open = p.ts_open + 86400) AS ret_6bar, (SELECT CASE WHEN b.close > 0 AND p.close > 0 AND b.ts_close < 1767225600 THEN ln(b.close / p.close) END FROM pr b WHERE b.asset = p.asset AND b.ts_open = p.ts_open + 172800) AS ret_12bar
FROM pr p
