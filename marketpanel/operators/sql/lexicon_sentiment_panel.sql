WITH pr AS (
    SELECT *,
            CASE WHEN volume_usd > 0 THEN ln(volume_usd) END AS log_volume,
            (high - low) / nullif(open, 0) AS bar_range,
            CASE WHEN close > 0 AND lag(close, 1) OVER w > 0 THEN ln(close / lag(close, 1) OVER w) END AS price_momentum_1,
            CASE WHEN close > 0 AND lag(close, 6) OVER w > 0 THEN ln(close / lag(close, 6) OVER w) END AS price_momentum_6
        FROM bar_store WHERE exchange = 'binance' AND "interval" = '4h'
        WINDOW w AS (PARTITION BY asset ORDER BY ts_open)
), prices AS (
    SELECT p.*, (SELECT CASE WHEN b.close > 0 AND p.close > 0 AND b.ts_close < 1767225600 THEN ln(b.close / p.close) END FROM pr b WHERE b.asset = p.asset AND b.ts_open = p.ts_open + 14400) AS ret_1bar, (SELECT CASE WHEN b.close > 0 AND p.close > 0 AND b.ts_close < 1767225600 THEN ln(b.close / p.close) END FROM pr b WHERE b.asset = p.asset AND b.ts_open = p.ts_open + 43200) AS ret_3bar, (SELECT CASE WHEN b.close > 0 AND p.close > 0 AND b.ts_close < 1767225600 THEN ln(b.close / p.close) END FROM pr b WHERE b.asset = p.asset AND b.ts_open = p.ts_open + 86400) AS ret_6bar, (SELECT CASE WHEN b.close > 0 AND p.close > 0 AND b.ts_close < 1767225600 THEN ln(b.close / p.close) END FROM pr b WHERE b.asset = p.asset AND b.ts_open = p.ts_open + 172800) AS ret_12bar,
        CASE WHEN count(price_momentum_1) OVER v = 6 THEN stddev_samp(price_momentum_1) OVER v END AS realized_vol_6
    FROM pr p
    WINDOW v AS (PARTITION BY asset ORDER BY ts_open ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
), sa AS (
    WITH s AS (
    SELECT p.asset, p.post_ts - ((p.post_ts % 14400) + 14400) % 14400 AS ts_open, p.platform, l.model_name, l.compound,
        1 + ln(1 + greatest(coalesce(p.upvotes, 0), 0) + coalesce(p.comments, 0) + coalesce(p.shares, 0)) AS ew,
        CAST(greatest(coalesce(p.upvotes, 0), 0) + 1 AS DOUBLE) AS uw
    FROM post_store p JOIN (SELECT s.platform, s.post_id, r.model_name, s.run_id, s.compound, s.scored_at
    FROM (SELECT platform, post_id, run_id, score_positive, score_negative, score_neutral, compound, scored_at FROM post_scores UNION ALL SELECT * FROM (WITH todo AS (
    SELECT platform, post_id, text_body FROM post_store p
    WHERE length(text_body) >= 20 AND NOT EXISTS (
        SELECT 1 FROM post_scores s JOIN score_runs r ON s.run_id = r.run_id
        WHERE r.model_name = 'lexicon' AND s.platform = p.platform AND s.post_id = p.post_id)
), t AS (
    SELECT platform, post_id,
        list_filter(regexp_split_to_array(lower(text_body), '[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: w <> '') AS words
    FROM todo
), m AS (
    SELECT u.platform, u.post_id,
        count(*) FILTER (WHERE v.valence > 0) AS pos, count(*) FILTER (WHERE v.valence < 0) AS neg,
        sum(v.valence) AS s
    FROM (SELECT platform, post_id, unnest(words) AS word FROM t) u JOIN valence_words v ON v.word = u.word
    GROUP BY u.platform, u.post_id
)
SELECT t.platform, t.post_id, 'lexicon-run' AS run_id,
    CASE WHEN len(t.words) > 0 THEN coalesce(m.pos, 0) / len(t.words) END AS score_positive,
    CASE WHEN len(t.words) > 0 THEN coalesce(m.neg, 0) / len(t.words) END AS score_negative,
    CASE WHEN len(t.words) > 0 THEN (len(t.words) - coalesce(m.pos, 0) - coalesce(m.neg, 0)) / len(t.words) END
        AS score_neutral,
    CASE WHEN len(t.words) > 0 THEN coalesce(m.s, 0) / sqrt(coalesce(m.s, 0) * coalesce(m.s, 0) + 15) END AS compound,
    CAST(1767225600 AS BIGINT) AS scored_at
FROM t LEFT JOIN m ON m.platform = t.platform AND m.post_id = t.post_id) new_scores) s JOIN (SELECT run_id, model_name FROM score_runs UNION ALL SELECT 'lexicon-run', 'lexicon') r ON s.run_id = r.run_id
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
), sv AS (
    SELECT * FROM (SELECT a.*, a.sentiment_mean - (SELECT b.sentiment_mean FROM sa b WHERE b.asset = a.asset AND b.platform = a.platform AND b.model_name = a.model_name AND b.ts_open = a.ts_open - 14400) AS sentiment_velocity_1,
        a.sentiment_mean - (SELECT b.sentiment_mean FROM sa b WHERE b.asset = a.asset AND b.platform = a.platform AND b.model_name = a.model_name AND b.ts_open = a.ts_open - 43200) AS sentiment_velocity_3,
        a.sentiment_mean - (SELECT b.sentiment_mean FROM sa b WHERE b.asset = a.asset AND b.platform = a.platform AND b.model_name = a.model_name AND b.ts_open = a.ts_open - 86400) AS sentiment_velocity_6,
        (a.sentiment_mean - (SELECT b.sentiment_mean FROM sa b WHERE b.asset = a.asset AND b.platform = a.platform AND b.model_name = a.model_name AND b.ts_open = a.ts_open - 14400)) - ((SELECT b.sentiment_mean FROM sa b WHERE b.asset = a.asset AND b.platform = a.platform AND b.model_name = a.model_name AND b.ts_open = a.ts_open - 14400) - (SELECT b.sentiment_mean FROM sa b WHERE b.asset = a.asset AND b.platform = a.platform AND b.model_name = a.model_name AND b.ts_open = a.ts_open - 28800)) AS sentiment_accel_1
    FROM sa a) x WHERE platform = 'all' AND model_name = 'lexicon'
)
SELECT coalesce(p.asset, s.asset) AS asset, coalesce(p.ts_open, s.ts_open) AS ts_open,
    p.open, p.high, p.low, p.close, p.volume, p.volume_usd, p.ret_1bar, p.ret_3bar, p.ret_6bar, p.ret_12bar,
    p.log_volume, p.price_momentum_1, p.price_momentum_6, p.realized_vol_6, p.bar_range,
    s.post_count, s.sentiment_mean, s.sentiment_weighted, s.sentiment_velocity_1, s.sentiment_velocity_3,
    s.sentiment_velocity_6, s.sentiment_accel_1, s.bull_ratio, s.bear_ratio, s.controversy_score,
    p.asset IS NOT NULL AS has_price, coalesce(s.post_count >= 1, false) AS has_sentiment,
    CASE WHEN s.post_count >= 5 THEN 'high' WHEN s.post_count >= 1 THEN 'low' ELSE 'missing' END AS sentiment_quality,
    CAST(1767225600 AS BIGINT) AS updated_at
FROM prices p FULL OUTER JOIN sv s ON p.asset = s.asset AND p.ts_open = s.ts_open
