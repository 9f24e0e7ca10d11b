WITH todo AS (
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
FROM t LEFT JOIN m ON m.platform = t.platform AND m.post_id = t.post_id
