SELECT asset, ts_open, 'duplicate_bar' AS check_name, 'error' AS severity,
    'count=' || CAST(count(*) AS VARCHAR) AS detail
FROM bar_store GROUP BY asset, ts_open HAVING count(*) > 1
