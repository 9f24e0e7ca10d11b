SELECT check_name, severity, CAST(count(*) AS BIGINT) AS findings,
    CAST(count(DISTINCT asset) AS BIGINT) AS assets, min(ts_open) AS first_bar, max(ts_open) AS last_bar
FROM quality_log GROUP BY check_name, severity ORDER BY check_name, severity
