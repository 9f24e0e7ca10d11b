SELECT arrival_seq, CAST(id AS VARCHAR) AS post_id,
    CAST(coalesce(public_metrics.like_count, 0) AS BIGINT) AS upvotes,
    CAST(coalesce(public_metrics.reply_count, 0) AS BIGINT) AS comments,
    CAST(coalesce(public_metrics.retweet_count, 0) AS BIGINT) AS shares,
    true AS is_original,
    CASE WHEN id IS NULL OR created_at IS NULL THEN 'not_null'
         WHEN count(*) FILTER (WHERE id IS NOT NULL AND created_at IS NOT NULL) OVER (PARTITION BY id) > 1
         THEN 'duplicate_key' END AS violation
FROM api_tweets
