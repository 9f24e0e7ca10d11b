WITH panel AS ({research_panel}), d AS (
    SELECT ts_open, sentiment_mean AS s, exp(ret_1bar) - 1 AS gain, avg(sentiment_mean) OVER (PARTITION BY ts_open) AS mean
    FROM panel WHERE sentiment_mean IS NOT NULL AND ret_1bar IS NOT NULL
), b AS (
    SELECT ts_open, count(*) AS assets, sum((s - mean) * gain) / nullif(sum(abs(s - mean)), 0) AS portfolio_return,
        avg(gain) AS market_return
    FROM d GROUP BY ts_open HAVING max(s) - min(s) > 1e-9
)
SELECT *, sum(portfolio_return) OVER (ORDER BY ts_open) AS cumulative_return FROM b
