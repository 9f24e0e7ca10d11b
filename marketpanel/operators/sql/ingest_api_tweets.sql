WITH rows AS (
    SELECT CAST(id AS VARCHAR) AS post_id, 'twitter' AS platform, search_asset AS asset,
        CAST(author_id AS VARCHAR) AS source, CAST(floor(epoch(created_at)) AS BIGINT) AS post_ts,
        substring(coalesce("text", ''), 1, 1000) AS text_body, CAST(author_id AS VARCHAR) AS author,
        CAST(coalesce(public_metrics.like_count, 0) AS BIGINT) AS upvotes,
        CAST(coalesce(public_metrics.reply_count, 0) AS BIGINT) AS comments,
        CAST(coalesce(public_metrics.retweet_count, 0) AS BIGINT) AS shares,
        true AS is_original, CAST(1767225600 AS BIGINT) AS ingested_at, arrival_seq, fetched_at
    FROM (SELECT * FROM api_tweets WHERE lang = 'en' AND is_retweet = false AND epoch(created_at) >= 1767211200) WHERE id IS NOT NULL AND created_at IS NOT NULL
), firsts AS (
    SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY platform, post_id ORDER BY arrival_seq) = 1
)
SELECT post_id, platform, asset, source, post_ts, text_body, author, upvotes, comments, shares, is_original, ingested_at FROM post_store
UNION ALL
SELECT post_id, platform, asset, source, post_ts, text_body, author, upvotes, comments, shares, is_original, ingested_at FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM post_store s WHERE s.platform = f.platform AND s.post_id = f.post_id)
