SELECT asset, platform, CAST(count(*) AS BIGINT) AS posts,
    CAST(to_timestamp(min(post_ts)) AT TIME ZONE 'UTC' AS DATE) AS earliest,
    CAST(to_timestamp(max(post_ts)) AT TIME ZONE 'UTC' AS DATE) AS latest
FROM post_store WHERE asset IS NOT NULL
GROUP BY asset, platform ORDER BY asset, platform
