WITH r AS (
    SELECT CAST(id AS VARCHAR) AS post_id, 'twitter' AS platform, search_asset AS asset,
        "user".username AS source, CAST(floor(epoch("date")) AS BIGINT) AS post_ts, substring(txt, 1, 1000) AS text_body,
        "user".username AS author, CAST(coalesce(likeCount, 0) AS BIGINT) AS upvotes,
        CAST(coalesce(replyCount, 0) AS BIGINT) AS comments, CAST(coalesce(retweetCount, 0) AS BIGINT) AS shares,
        true AS is_original, CAST(fetched_at AS BIGINT) AS ingested_at, arrival_seq, fetched_at
    FROM (SELECT *, coalesce(nullif(rawContent, ''), nullif(content, ''), '') AS txt FROM archive_tweets WHERE id IS NOT NULL AND "date" IS NOT NULL) r
    WHERE length(txt) >= 20
), firsts AS (
    SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY arrival_seq) = 1
)
SELECT asset, post_ts - ((post_ts % 14400) + 14400) % 14400 AS ts_open, CAST(count(*) AS BIGINT) AS posts,
    CAST(sum(upvotes) AS BIGINT) AS upvotes
FROM firsts GROUP BY ALL
