WITH rows AS (
    SELECT CAST(id AS VARCHAR) AS post_id, 'twitter' AS platform, search_asset AS asset,
        "user".username AS source, CAST(floor(epoch("date")) AS BIGINT) AS post_ts, substring(txt, 1, 1000) AS text_body,
        "user".username AS author, CAST(coalesce(likeCount, 0) AS BIGINT) AS upvotes,
        CAST(coalesce(replyCount, 0) AS BIGINT) AS comments, CAST(coalesce(retweetCount, 0) AS BIGINT) AS shares,
        true AS is_original, CAST(1767225600 AS BIGINT) AS ingested_at, arrival_seq, fetched_at
    FROM (SELECT *, coalesce(nullif(rawContent, ''), nullif(content, ''), '') AS txt FROM (SELECT * FROM archive_tweets WHERE lang = 'en' AND is_retweet = false AND (likeCount IS NULL OR likeCount >= 2)) WHERE id IS NOT NULL AND "date" IS NOT NULL) r
    WHERE length(txt) >= 20
), firsts AS (
    SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY platform, post_id ORDER BY arrival_seq) = 1
)
SELECT post_id, platform, asset, source, post_ts, text_body, author, upvotes, comments, shares, is_original, ingested_at FROM post_store
UNION ALL
SELECT post_id, platform, asset, source, post_ts, text_body, author, upvotes, comments, shares, is_original, ingested_at FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM post_store s WHERE s.platform = f.platform AND s.post_id = f.post_id)
