WITH o AS (
    SELECT *, 'submissions' AS offer_source, 0 AS source_rank FROM (SELECT id AS post_id, 'reddit' AS platform, CASE
        WHEN regexp_matches(txt, '(?i)[$#]BTC|(?:^|[^\p{L}\p{N}_])BTC(?:$|[^\p{L}\p{N}_])') THEN 'BTC'
        WHEN regexp_matches(txt, '(?i)[$#]ETH|(?:^|[^\p{L}\p{N}_])ETH(?:$|[^\p{L}\p{N}_])') THEN 'ETH'
        WHEN regexp_matches(txt, '(?i)[$#]BNB|(?:^|[^\p{L}\p{N}_])BNB(?:$|[^\p{L}\p{N}_])') THEN 'BNB'
        WHEN regexp_matches(txt, '(?i)[$#]SOL|(?:^|[^\p{L}\p{N}_])SOL(?:$|[^\p{L}\p{N}_])') THEN 'SOL'
        WHEN regexp_matches(txt, '(?i)[$#]XRP|(?:^|[^\p{L}\p{N}_])XRP(?:$|[^\p{L}\p{N}_])') THEN 'XRP'
        WHEN regexp_matches(txt, '(?i)[$#]DOGE|(?:^|[^\p{L}\p{N}_])DOGE(?:$|[^\p{L}\p{N}_])') THEN 'DOGE'
        WHEN regexp_matches(txt, '(?i)[$#]ADA|(?:^|[^\p{L}\p{N}_])ADA(?:$|[^\p{L}\p{N}_])') THEN 'ADA'
        WHEN regexp_matches(txt, '(?i)[$#]AVAX|(?:^|[^\p{L}\p{N}_])AVAX(?:$|[^\p{L}\p{N}_])') THEN 'AVAX'
        WHEN regexp_matches(txt, '(?i)[$#]SHIB|(?:^|[^\p{L}\p{N}_])SHIB(?:$|[^\p{L}\p{N}_])') THEN 'SHIB'
        WHEN regexp_matches(txt, '(?i)[$#]TON|(?:^|[^\p{L}\p{N}_])TON(?:$|[^\p{L}\p{N}_])') THEN 'TON'
        WHEN regexp_matches(txt, '(?i)[$#]LINK|(?:^|[^\p{L}\p{N}_])LINK(?:$|[^\p{L}\p{N}_])') THEN 'LINK'
        WHEN regexp_matches(txt, '(?i)[$#]DOT|(?:^|[^\p{L}\p{N}_])DOT(?:$|[^\p{L}\p{N}_])') THEN 'DOT'
        WHEN regexp_matches(txt, '(?i)[$#]POL|(?:^|[^\p{L}\p{N}_])POL(?:$|[^\p{L}\p{N}_])') THEN 'POL'
        WHEN regexp_matches(txt, '(?i)[$#]LTC|(?:^|[^\p{L}\p{N}_])LTC(?:$|[^\p{L}\p{N}_])') THEN 'LTC'
        WHEN regexp_matches(txt, '(?i)[$#]BCH|(?:^|[^\p{L}\p{N}_])BCH(?:$|[^\p{L}\p{N}_])') THEN 'BCH'
        WHEN regexp_matches(txt, '(?i)[$#]UNI|(?:^|[^\p{L}\p{N}_])UNI(?:$|[^\p{L}\p{N}_])') THEN 'UNI'
        WHEN regexp_matches(txt, '(?i)[$#]ATOM|(?:^|[^\p{L}\p{N}_])ATOM(?:$|[^\p{L}\p{N}_])') THEN 'ATOM'
        WHEN regexp_matches(txt, '(?i)[$#]XLM|(?:^|[^\p{L}\p{N}_])XLM(?:$|[^\p{L}\p{N}_])') THEN 'XLM'
        WHEN regexp_matches(txt, '(?i)[$#]ICP|(?:^|[^\p{L}\p{N}_])ICP(?:$|[^\p{L}\p{N}_])') THEN 'ICP'
        WHEN regexp_matches(txt, '(?i)[$#]FIL|(?:^|[^\p{L}\p{N}_])FIL(?:$|[^\p{L}\p{N}_])') THEN 'FIL'
    END AS asset,
        subreddit AS source, CAST(floor(created_utc) AS BIGINT) AS post_ts, substring(txt, 1, 4000) AS text_body,
        author, CAST(score AS BIGINT) AS upvotes, CAST(num_comments AS BIGINT) AS comments, CAST(0 AS BIGINT) AS shares,
        true AS is_original, CAST(1767225600 AS BIGINT) AS ingested_at, arrival_seq, fetched_at
    FROM (SELECT *, trim(coalesce(title, '') || ' ' || coalesce(selftext, ''), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS txt
          FROM reddit_posts WHERE id IS NOT NULL AND created_utc IS NOT NULL) r
    WHERE length(txt) >= 20) s1
    UNION ALL SELECT *, 'comments', 1 FROM (SELECT 'c_' || id AS post_id, 'reddit' AS platform, CASE
        WHEN regexp_matches(txt, '(?i)[$#]BTC|(?:^|[^\p{L}\p{N}_])BTC(?:$|[^\p{L}\p{N}_])') THEN 'BTC'
        WHEN regexp_matches(txt, '(?i)[$#]ETH|(?:^|[^\p{L}\p{N}_])ETH(?:$|[^\p{L}\p{N}_])') THEN 'ETH'
        WHEN regexp_matches(txt, '(?i)[$#]BNB|(?:^|[^\p{L}\p{N}_])BNB(?:$|[^\p{L}\p{N}_])') THEN 'BNB'
        WHEN regexp_matches(txt, '(?i)[$#]SOL|(?:^|[^\p{L}\p{N}_])SOL(?:$|[^\p{L}\p{N}_])') THEN 'SOL'
        WHEN regexp_matches(txt, '(?i)[$#]XRP|(?:^|[^\p{L}\p{N}_])XRP(?:$|[^\p{L}\p{N}_])') THEN 'XRP'
        WHEN regexp_matches(txt, '(?i)[$#]DOGE|(?:^|[^\p{L}\p{N}_])DOGE(?:$|[^\p{L}\p{N}_])') THEN 'DOGE'
        WHEN regexp_matches(txt, '(?i)[$#]ADA|(?:^|[^\p{L}\p{N}_])ADA(?:$|[^\p{L}\p{N}_])') THEN 'ADA'
        WHEN regexp_matches(txt, '(?i)[$#]AVAX|(?:^|[^\p{L}\p{N}_])AVAX(?:$|[^\p{L}\p{N}_])') THEN 'AVAX'
        WHEN regexp_matches(txt, '(?i)[$#]SHIB|(?:^|[^\p{L}\p{N}_])SHIB(?:$|[^\p{L}\p{N}_])') THEN 'SHIB'
        WHEN regexp_matches(txt, '(?i)[$#]TON|(?:^|[^\p{L}\p{N}_])TON(?:$|[^\p{L}\p{N}_])') THEN 'TON'
        WHEN regexp_matches(txt, '(?i)[$#]LINK|(?:^|[^\p{L}\p{N}_])LINK(?:$|[^\p{L}\p{N}_])') THEN 'LINK'
        WHEN regexp_matches(txt, '(?i)[$#]DOT|(?:^|[^\p{L}\p{N}_])DOT(?:$|[^\p{L}\p{N}_])') THEN 'DOT'
        WHEN regexp_matches(txt, '(?i)[$#]POL|(?:^|[^\p{L}\p{N}_])POL(?:$|[^\p{L}\p{N}_])') THEN 'POL'
        WHEN regexp_matches(txt, '(?i)[$#]LTC|(?:^|[^\p{L}\p{N}_])LTC(?:$|[^\p{L}\p{N}_])') THEN 'LTC'
        WHEN regexp_matches(txt, '(?i)[$#]BCH|(?:^|[^\p{L}\p{N}_])BCH(?:$|[^\p{L}\p{N}_])') THEN 'BCH'
        WHEN regexp_matches(txt, '(?i)[$#]UNI|(?:^|[^\p{L}\p{N}_])UNI(?:$|[^\p{L}\p{N}_])') THEN 'UNI'
        WHEN regexp_matches(txt, '(?i)[$#]ATOM|(?:^|[^\p{L}\p{N}_])ATOM(?:$|[^\p{L}\p{N}_])') THEN 'ATOM'
        WHEN regexp_matches(txt, '(?i)[$#]XLM|(?:^|[^\p{L}\p{N}_])XLM(?:$|[^\p{L}\p{N}_])') THEN 'XLM'
        WHEN regexp_matches(txt, '(?i)[$#]ICP|(?:^|[^\p{L}\p{N}_])ICP(?:$|[^\p{L}\p{N}_])') THEN 'ICP'
        WHEN regexp_matches(txt, '(?i)[$#]FIL|(?:^|[^\p{L}\p{N}_])FIL(?:$|[^\p{L}\p{N}_])') THEN 'FIL'
    END AS asset,
        subreddit AS source, CAST(floor(created_utc) AS BIGINT) AS post_ts, substring(txt, 1, 2000) AS text_body,
        author, CAST(score AS BIGINT) AS upvotes, CAST(0 AS BIGINT) AS comments, CAST(0 AS BIGINT) AS shares,
        false AS is_original, CAST(1767225600 AS BIGINT) AS ingested_at, arrival_seq, fetched_at
    FROM (SELECT *, coalesce(body, '') AS txt FROM reddit_comments WHERE id IS NOT NULL AND created_utc IS NOT NULL) r
    WHERE length(txt) >= 20) s2
    UNION ALL SELECT *, 'archive', 2 FROM (SELECT CAST(id AS VARCHAR) AS post_id, 'twitter' AS platform, search_asset AS asset,
        "user".username AS source, CAST(floor(epoch("date")) AS BIGINT) AS post_ts, substring(txt, 1, 1000) AS text_body,
        "user".username AS author, CAST(coalesce(likeCount, 0) AS BIGINT) AS upvotes,
        CAST(coalesce(replyCount, 0) AS BIGINT) AS comments, CAST(coalesce(retweetCount, 0) AS BIGINT) AS shares,
        true AS is_original, CAST(1767225600 AS BIGINT) AS ingested_at, arrival_seq, fetched_at
    FROM (SELECT *, coalesce(nullif(rawContent, ''), nullif(content, ''), '') AS txt FROM archive_tweets WHERE id IS NOT NULL AND "date" IS NOT NULL) r
    WHERE length(txt) >= 20) s3
    UNION ALL SELECT *, 'api', 3 FROM (SELECT CAST(id AS VARCHAR) AS post_id, 'twitter' AS platform, search_asset AS asset,
        CAST(author_id AS VARCHAR) AS source, CAST(floor(epoch(created_at)) AS BIGINT) AS post_ts,
        substring(coalesce("text", ''), 1, 1000) AS text_body, CAST(author_id AS VARCHAR) AS author,
        CAST(coalesce(public_metrics.like_count, 0) AS BIGINT) AS upvotes,
        CAST(coalesce(public_metrics.reply_count, 0) AS BIGINT) AS comments,
        CAST(coalesce(public_metrics.retweet_count, 0) AS BIGINT) AS shares,
        true AS is_original, CAST(1767225600 AS BIGINT) AS ingested_at, arrival_seq, fetched_at
    FROM api_tweets WHERE id IS NOT NULL AND created_at IS NOT NULL) s4
), firsts AS (
    SELECT * FROM o
    QUALIFY row_number() OVER (PARTITION BY platform, post_id
        ORDER BY fetched_at, arrival_seq, source_rank, CASE WHEN asset = 'BTC' THEN 1 WHEN asset = 'ETH' THEN 2 WHEN asset = 'BNB' THEN 3 WHEN asset = 'SOL' THEN 4 WHEN asset = 'XRP' THEN 5 WHEN asset = 'DOGE' THEN 6 WHEN asset = 'ADA' THEN 7 WHEN asset = 'AVAX' THEN 8 WHEN asset = 'SHIB' THEN 9 WHEN asset = 'TON' THEN 10 WHEN asset = 'LINK' THEN 11 WHEN asset = 'DOT' THEN 12 WHEN asset = 'POL' THEN 13 WHEN asset = 'LTC' THEN 14 WHEN asset = 'BCH' THEN 15 WHEN asset = 'UNI' THEN 16 WHEN asset = 'ATOM' THEN 17 WHEN asset = 'XLM' THEN 18 WHEN asset = 'ICP' THEN 19 WHEN asset = 'FIL' THEN 20 ELSE 21 END) = 1
), added AS (
    SELECT * FROM firsts f
    WHERE NOT EXISTS (SELECT 1 FROM post_store s WHERE s.platform = f.platform AND s.post_id = f.post_id)
)
SELECT post_id, platform, asset, source, post_ts, text_body, author, upvotes, comments, shares, is_original, ingested_at FROM post_store
UNION ALL
SELECT post_id, platform, asset, source, post_ts, text_body, author, upvotes, comments, shares, is_original, ingested_at FROM added
