WITH t AS (
    SELECT * FROM (SELECT * FROM api_tweets QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_seq DESC) = 1) x
    WHERE lang = 'en' AND is_retweet = false AND epoch(created_at) >= 1767211200
), m AS (
    SELECT t.*, a.asset AS matched FROM t, (VALUES ('BTC', 1), ('ETH', 2), ('BNB', 3), ('SOL', 4), ('XRP', 5), ('DOGE', 6), ('ADA', 7), ('AVAX', 8), ('SHIB', 9), ('TON', 10), ('LINK', 11), ('DOT', 12), ('POL', 13), ('LTC', 14), ('BCH', 15), ('UNI', 16), ('ATOM', 17), ('XLM', 18), ('ICP', 19), ('FIL', 20)) AS a(asset, pos)
    WHERE list_contains(list_transform(list_filter(regexp_split_to_array(coalesce(t."text", ''), '[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda t: t <> ''), lambda t: lower(t)), lower('#' || a.asset)) OR list_contains(list_transform(list_filter(regexp_split_to_array(coalesce(t."text", ''), '[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda t: t <> ''), lambda t: lower(t)), lower('$' || a.asset)) OR list_contains(list_transform(list_filter(regexp_split_to_array(coalesce(t."text", ''), '[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda t: t <> ''), lambda t: lower(t)), lower(a.asset))
), capped AS (
    SELECT * FROM m
    QUALIFY row_number() OVER (PARTITION BY matched ORDER BY created_at DESC, id ASC) <= 500
)
SELECT asset, post_id, post_ts, upvotes, text_body FROM (
    SELECT CAST(id AS VARCHAR) AS post_id, 'twitter' AS platform, matched AS asset,
        CAST(author_id AS VARCHAR) AS source, CAST(floor(epoch(created_at)) AS BIGINT) AS post_ts,
        substring(coalesce("text", ''), 1, 1000) AS text_body, CAST(author_id AS VARCHAR) AS author,
        CAST(coalesce(public_metrics.like_count, 0) AS BIGINT) AS upvotes,
        CAST(coalesce(public_metrics.reply_count, 0) AS BIGINT) AS comments,
        CAST(coalesce(public_metrics.retweet_count, 0) AS BIGINT) AS shares,
        true AS is_original, CAST(1767225600 AS BIGINT) AS ingested_at, arrival_seq, fetched_at
    FROM capped WHERE id IS NOT NULL AND created_at IS NOT NULL
) r
