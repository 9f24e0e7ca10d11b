WITH p AS (
    SELECT asset, post_ts, author, upvotes,
        CASE WHEN post_ts - lag(post_ts) OVER (PARTITION BY asset ORDER BY post_ts) < 14400 THEN 0 ELSE 1 END AS starts
    FROM post_store WHERE asset IS NOT NULL
), b AS (
    SELECT *, sum(starts) OVER (PARTITION BY asset ORDER BY post_ts) AS burst FROM p
)
SELECT asset, min(post_ts) AS first_post, max(post_ts) AS last_post, count(*) AS posts,
    count(DISTINCT author) AS authors, CAST(sum(coalesce(upvotes, 0)) AS BIGINT) AS upvotes
FROM b GROUP BY asset, burst
