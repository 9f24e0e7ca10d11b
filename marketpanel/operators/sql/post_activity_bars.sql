SELECT asset, post_ts - ((post_ts % 14400) + 14400) % 14400 AS ts_open, platform,
    CAST(count(*) AS BIGINT) AS posts, CAST(sum(coalesce(upvotes, 0)) AS BIGINT) AS upvotes,
    CAST(sum(coalesce(comments, 0)) AS BIGINT) AS comments, CAST(sum(coalesce(shares, 0)) AS BIGINT) AS shares,
    CAST(count(DISTINCT author) AS BIGINT) AS authors
FROM post_store WHERE asset IS NOT NULL
GROUP BY ALL
