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
)
SELECT asset, ts_open, platform, model_name, CAST(count(*) AS BIGINT) AS post_count, sum(ew) AS weighted_post_count, avg(compound) AS sentiment_mean,
        CAST(median(compound) AS DOUBLE) AS sentiment_median, stddev_samp(compound) AS sentiment_std,
        sum(compound * uw) / sum(uw) AS sentiment_weighted, CAST(1767225600 AS BIGINT) AS computed_at
FROM s GROUP BY asset, ts_open, platform, model_name
