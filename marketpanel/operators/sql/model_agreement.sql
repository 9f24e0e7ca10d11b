WITH l AS ({latest_post_scores}), c AS (
    SELECT *, CASE WHEN compound >= 0.05 THEN 1 WHEN compound <= -0.05 THEN -1 ELSE 0 END AS class FROM l
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS posts, avg(a.compound - b.compound) AS mean_difference,
    CASE WHEN min(a.compound) < max(a.compound) AND min(b.compound) < max(b.compound)
        THEN corr(a.compound, b.compound) END AS correlation,
    avg(CASE WHEN a.class = b.class THEN 1.0 ELSE 0.0 END) AS same_class
FROM c a JOIN c b ON a.platform = b.platform AND a.post_id = b.post_id AND a.model_name < b.model_name
GROUP BY a.model_name, b.model_name
