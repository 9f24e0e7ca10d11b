SELECT asset, ts_open, 'zero_volume' AS check_name, 'warn' AS severity,
    'volume=' || coalesce(CASE WHEN regexp_matches(CAST(volume AS VARCHAR), 'e') THEN regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 1) || CASE WHEN (length(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) <= 0 THEN '0.' || repeat('0', -(length(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER))) || (regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)) WHEN (length(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) >= length((regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3))) THEN (regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)) || repeat('0', (length(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) - length((regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)))) || '.0' ELSE substring((regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)), 1, (length(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER))) || '.' || substring((regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2) || regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 3)), (length(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 2)) + TRY_CAST(regexp_extract(CAST(volume AS VARCHAR), '^(-?)([0-9]+)(?:[.]([0-9]+))?e([-+][0-9]+)$', 4) AS INTEGER)) + 1) END ELSE CAST(volume AS VARCHAR) END, '') AS detail
FROM bar_store WHERE volume = 0 OR volume IS NULL
