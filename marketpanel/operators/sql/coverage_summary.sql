SELECT asset, CAST(count(*) AS BIGINT) AS total_bars,
    CAST(sum(CAST(has_price AS INTEGER)) AS BIGINT) AS bars_with_price,
    CAST(sum(CAST(has_sentiment AS INTEGER)) AS BIGINT) AS bars_with_sentiment,
    CAST(sum(CAST(has_price AND has_sentiment AS INTEGER)) AS BIGINT) AS bars_complete,
    CAST(round(CAST(sum(post_count) AS DECIMAL(38, 10)) / count(post_count), 1) AS DOUBLE) AS avg_posts_per_bar,
    min(ts_open) AS earliest_bar, max(ts_open) AS latest_bar
FROM panel_state GROUP BY asset ORDER BY asset
