SELECT r.run_id, r.model_name, r.model_version, r.started_at, r.completed_at,
    CAST(count(s.compound) AS BIGINT) AS posts_scored,
    CAST(count(s.run_id) - count(s.compound) AS BIGINT) AS errors,
    r.params_json
FROM score_runs r LEFT JOIN post_scores s ON s.run_id = r.run_id
GROUP BY r.run_id, r.model_name, r.model_version, r.started_at, r.completed_at, r.params_json
