WITH f AS (
    SELECT asset, ts_open, 'zero_volume' AS check_name, 'warn' AS severity,
        'volume=' || coalesce(CASE WHEN regexp_matches(CAST(volume AS VARCHAR), 'e') THEN regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 1) || CASE WHEN (length(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) <= 0 THEN '0.' || repeat('0', -(length(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER))) || (regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)) WHEN (length(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) >= length((regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3))) THEN (regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)) || repeat('0', (length(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) - length((regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)))) || '.0' ELSE substring((regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)), 1, (length(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER))) || '.' || substring((regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)), (length(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) + 1) END ELSE CAST(volume AS VARCHAR) END, '') AS detail
    FROM bar_store WHERE volume = 0 OR volume IS NULL
    UNION ALL
    SELECT asset, ts_open, 'ohlc_invalid', 'error', 'h=' || CASE WHEN regexp_matches(CAST(high AS VARCHAR), 'e') THEN regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 1) || CASE WHEN (length(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) <= 0 THEN '0.' || repeat('0', -(length(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER))) || (regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)) WHEN (length(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) >= length((regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3))) THEN (regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)) || repeat('0', (length(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) - length((regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)))) || '.0' ELSE substring((regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)), 1, (length(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER))) || '.' || substring((regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)), (length(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) + 1) END ELSE CAST(high AS VARCHAR) END || ' l=' || CASE WHEN regexp_matches(CAST(low AS VARCHAR), 'e') THEN regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 1) || CASE WHEN (length(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) <= 0 THEN '0.' || repeat('0', -(length(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER))) || (regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)) WHEN (length(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) >= length((regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3))) THEN (regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)) || repeat('0', (length(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) - length((regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)))) || '.0' ELSE substring((regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)), 1, (length(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER))) || '.' || substring((regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)), (length(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) + 1) END ELSE CAST(low AS VARCHAR) END
    FROM bar_store WHERE high < low OR open <= 0 OR close <= 0
    UNION ALL
    SELECT asset, ts_open, 'duplicate_bar', 'error', 'count=' || CAST(count(*) AS VARCHAR)
    FROM bar_store GROUP BY asset, ts_open HAVING count(*) > 1
    UNION ALL
    SELECT asset, ts_open, 'price_gap', 'warn', 'ratio=' || CAST(round(ratio, 2) AS VARCHAR)
    FROM (SELECT asset, ts_open,
            close / nullif(lag(close) OVER w, 0) AS ratio,
            round((ts_open - lag(ts_open) OVER w) / 3600.0, 1) AS gap_hours
        FROM bar_store WHERE exchange = 'binance' AND "interval" = '4h'
        WINDOW w AS (PARTITION BY asset ORDER BY ts_open)) q WHERE ratio > 3 OR ratio < 0.33
    UNION ALL
    SELECT asset, ts_open, 'time_gap', 'warn', 'gap_hours=' || CAST(gap_hours AS VARCHAR)
    FROM (SELECT asset, ts_open,
            close / nullif(lag(close) OVER w, 0) AS ratio,
            round((ts_open - lag(ts_open) OVER w) / 3600.0, 1) AS gap_hours
        FROM bar_store WHERE exchange = 'binance' AND "interval" = '4h'
        WINDOW w AS (PARTITION BY asset ORDER BY ts_open)) q WHERE gap_hours > 8
), merged AS (
    WITH f AS (
        SELECT asset, ts_open, 'zero_volume' AS check_name, 'warn' AS severity,
            'volume=' || coalesce(CASE WHEN regexp_matches(CAST(volume AS VARCHAR), 'e') THEN regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 1) || CASE WHEN (length(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) <= 0 THEN '0.' || repeat('0', -(length(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER))) || (regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)) WHEN (length(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) >= length((regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3))) THEN (regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)) || repeat('0', (length(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) - length((regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)))) || '.0' ELSE substring((regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)), 1, (length(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER))) || '.' || substring((regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)), (length(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) + 1) END ELSE CAST(volume AS VARCHAR) END, '') AS detail
        FROM bar_store WHERE volume = 0 OR volume IS NULL
        UNION ALL
        SELECT asset, ts_open, 'ohlc_invalid', 'error', 'h=' || CASE WHEN regexp_matches(CAST(high AS VARCHAR), 'e') THEN regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 1) || CASE WHEN (length(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) <= 0 THEN '0.' || repeat('0', -(length(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER))) || (regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)) WHEN (length(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) >= length((regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3))) THEN (regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)) || repeat('0', (length(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) - length((regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)))) || '.0' ELSE substring((regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)), 1, (length(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER))) || '.' || substring((regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)), (length(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(high AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) + 1) END ELSE CAST(high AS VARCHAR) END || ' l=' || CASE WHEN regexp_matches(CAST(low AS VARCHAR), 'e') THEN regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 1) || CASE WHEN (length(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) <= 0 THEN '0.' || repeat('0', -(length(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER))) || (regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)) WHEN (length(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) >= length((regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3))) THEN (regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)) || repeat('0', (length(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) - length((regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)))) || '.0' ELSE substring((regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)), 1, (length(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER))) || '.' || substring((regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)), (length(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(low AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) + 1) END ELSE CAST(low AS VARCHAR) END
        FROM bar_store WHERE high < low OR open <= 0 OR close <= 0
        UNION ALL
        SELECT asset, ts_open, 'duplicate_bar', 'error', 'count=' || CAST(count(*) AS VARCHAR)
        FROM bar_store GROUP BY asset, ts_open HAVING count(*) > 1
        UNION ALL
        SELECT asset, ts_open, 'price_gap', 'warn', 'ratio=' || CAST(round(ratio, 2) AS VARCHAR)
        FROM (SELECT asset, ts_open,
                close / nullif(lag(close) OVER w, 0) AS ratio,
                round((ts_open - lag(ts_open) OVER w) / 3600.0, 1) AS gap_hours
            FROM bar_store WHERE exchange = 'binance' AND "interval" = '4h'
            WINDOW w AS (PARTITION BY asset ORDER BY ts_open)) q WHERE ratio > 3 OR ratio < 0.33
        UNION ALL
        SELECT asset, ts_open, 'time_gap', 'warn', 'gap_hours=' || CAST(gap_hours AS VARCHAR)
        FROM (SELECT asset, ts_open,
                close / nullif(lag(close) OVER w, 0) AS ratio,
                round((ts_open - lag(ts_open) OVER w) / 3600.0, 1) AS gap_hours
            FROM bar_store WHERE exchange = 'binance' AND "interval" = '4h'
            WINDOW w AS (PARTITION BY asset ORDER BY ts_open)) q WHERE gap_hours > 8
    ), c AS (
        SELECT asset, ts_open, check_name, max(severity) AS severity, max(detail) AS detail,
               CAST(1767225600 AS BIGINT) AS logged_at
        FROM f GROUP BY asset, ts_open, check_name
    )
    SELECT asset, ts_open, check_name, severity, detail, logged_at FROM quality_log l
    WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.asset = l.asset AND c.ts_open = l.ts_open AND c.check_name = l.check_name)
    UNION ALL
    SELECT asset, ts_open, check_name, severity, detail, logged_at FROM c
    
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM f) AS findings, (SELECT CAST(count(*) AS BIGINT) FROM merged) AS log_rows
