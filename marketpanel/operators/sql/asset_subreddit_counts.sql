WITH feed AS (
    WITH ranked AS (
        SELECT *, hot_rank AS feed_rank FROM (SELECT * FROM reddit_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_seq DESC) = 1) x
        QUALIFY row_number() OVER (PARTITION BY subreddit ORDER BY hot_rank, id) <= 100
    )
    SELECT post_id, source, asset, post_ts, text_body, upvotes, feed_rank AS rank FROM (
        SELECT id AS post_id, 'reddit' AS platform, CASE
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
            true AS is_original, CAST(1767225600 AS BIGINT) AS ingested_at, arrival_seq, fetched_at, feed_rank
        FROM (SELECT *, trim(coalesce(title, '') || ' ' || coalesce(selftext, ''), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS txt
              FROM ranked WHERE id IS NOT NULL AND created_utc IS NOT NULL) r
        WHERE length(txt) >= 20
    ) r
    
), owners(community, asset) AS (
    VALUES ('Bitcoin', 'BTC'), ('CryptoCurrency', 'BTC'), ('ethereum', 'ETH'), ('solana', 'SOL'),
           ('cardano', 'ADA'), ('dogecoin', 'DOGE'), ('SatoshiStreetBets', 'DOGE'), ('Chainlink', 'LINK'),
           ('dot', 'DOT'), ('0xPolygon', 'POL'), ('Avax', 'AVAX'), ('UniSwap', 'UNI')
), mapped(asset) AS (
    VALUES ('BTC'), ('ETH'), ('SOL'), ('ADA'), ('DOGE'), ('LINK'), ('DOT'), ('POL'), ('AVAX'), ('UNI')
)
SELECT m.asset, CAST(count(f.post_id) AS BIGINT) AS posts
FROM mapped m LEFT JOIN owners o ON o.asset = m.asset LEFT JOIN feed f ON f.source = o.community
GROUP BY m.asset
