SELECT s.platform, s.post_id, r.model_name, s.run_id, s.compound, s.scored_at
    FROM post_scores s JOIN score_runs r ON s.run_id = r.run_id
    WHERE s.compound IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY s.platform, s.post_id, r.model_name
                               ORDER BY s.scored_at DESC, s.run_id DESC) = 1
