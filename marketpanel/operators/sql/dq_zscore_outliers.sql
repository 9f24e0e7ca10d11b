WITH pr AS (
    SELECT *,
            CASE WHEN volume_usd > 0 THEN ln(volume_usd) END AS log_volume,
            (high - low) / nullif(open, 0) AS bar_range,
            CASE WHEN close > 0 AND lag(close, 1) OVER w > 0 THEN ln(close / lag(close, 1) OVER w) END AS price_momentum_1,
            CASE WHEN close > 0 AND lag(close, 6) OVER w > 0 THEN ln(close / lag(close, 6) OVER w) END AS price_momentum_6
        FROM bar_store WHERE exchange = 'binance' AND "interval" = '4h'
        WINDOW w AS (PARTITION BY asset ORDER BY ts_open)
), sa AS (
    WITH s AS (
        SELECT p.asset, p.post_ts - ((p.post_ts % 14400) + 14400) % 14400 AS ts_open, p.platform, l.model_name, l.compound,
            1 + ln(1 + greatest(coalesce(p.upvotes, 0), 0) + coalesce(p.comments, 0) + coalesce(p.shares, 0)) AS ew,
            CAST(greatest(coalesce(p.upvotes, 0), 0) + 1 AS DOUBLE) AS uw
        FROM post_store p JOIN (SELECT s.platform, s.post_id, r.model_name, s.run_id, s.compound, s.scored_at
        FROM post_scores s JOIN score_runs r ON s.run_id = r.run_id
        WHERE s.compound IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY s.platform, s.post_id, r.model_name
                                   ORDER BY s.scored_at DESC, s.run_id DESC) = 1) l ON p.platform = l.platform AND p.post_id = l.post_id
        WHERE p.asset IS NOT NULL
    ), g AS (
        SELECT asset, ts_open, platform, model_name, CAST(count(*) AS BIGINT) AS post_count, sum(ew) AS weighted_post_count, avg(compound) AS sentiment_mean,
            CAST(median(compound) AS DOUBLE) AS sentiment_median, stddev_samp(compound) AS sentiment_std,
            sum(compound * uw) / sum(uw) AS sentiment_weighted, avg(CASE WHEN compound >= 0.05 THEN 1.0 ELSE 0.0 END) AS bull_ratio,
            avg(CASE WHEN compound <= -0.05 THEN 1.0 ELSE 0.0 END) AS bear_ratio FROM s GROUP BY asset, ts_open, platform, model_name
        UNION ALL
        SELECT asset, ts_open, 'all', model_name, CAST(count(*) AS BIGINT) AS post_count, sum(ew) AS weighted_post_count, avg(compound) AS sentiment_mean,
            CAST(median(compound) AS DOUBLE) AS sentiment_median, stddev_samp(compound) AS sentiment_std,
            sum(compound * uw) / sum(uw) AS sentiment_weighted, avg(CASE WHEN compound >= 0.05 THEN 1.0 ELSE 0.0 END) AS bull_ratio,
            avg(CASE WHEN compound <= -0.05 THEN 1.0 ELSE 0.0 END) AS bear_ratio FROM s GROUP BY asset, ts_open, model_name
    )
    SELECT asset, ts_open, platform, model_name, post_count, weighted_post_count, sentiment_mean, sentiment_median,
        sentiment_std, sentiment_weighted, CAST(1767225600 AS BIGINT) AS computed_at, bull_ratio, bear_ratio,
        bull_ratio * bear_ratio * 4 AS controversy_score
    FROM g
), x AS (
    SELECT asset, ts_open, price_momentum_1 AS x, 'price_outlier' AS check_name FROM pr
    UNION ALL
    SELECT asset, ts_open, sentiment_mean, 'sentiment_outlier' FROM sa WHERE platform = 'all' AND model_name = 'finbert'
), z AS (
    SELECT *, (x - avg(x) OVER w) / nullif(stddev_samp(x) OVER w, 0) AS z FROM x
    WINDOW w AS (PARTITION BY asset, check_name)
)
SELECT asset, ts_open, check_name, 'warn' AS severity, 'z=' || printf('%.2f', z) AS detail
FROM z WHERE abs(z) > 4.0
