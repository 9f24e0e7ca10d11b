WITH panel AS ({research_panel}), d AS (
    SELECT asset, ts_open, sentiment_mean AS x, ret_1bar AS y FROM panel WHERE sentiment_mean IS NOT NULL
)
SELECT a.asset, a.ts_open, count(*) AS train_rows, avg(b.y) AS baseline,
    regr_intercept(b.y, b.x) + regr_slope(b.y, b.x) * any_value(a.x) AS forecast, any_value(a.y) AS ret_1bar
FROM d a JOIN d b ON b.asset = a.asset AND b.ts_open <= a.ts_open - 14400 AND b.y IS NOT NULL
GROUP BY a.asset, a.ts_open
HAVING count(*) >= 10 AND min(b.x) < max(b.x)
