-- Reads `to_score`: rows with a unique `row_id` and the list `x` of their 31 features.
WITH RECURSIVE walk AS (
  SELECT row_id, unnest((SELECT list(node_id) FROM saved_forests WHERE depth = 0)) AS node_id
  FROM to_score
  UNION ALL
  SELECT row_id, CASE WHEN x[feature_no] <= threshold THEN left_id ELSE right_id END
  FROM walk JOIN saved_forests USING (node_id) JOIN to_score USING (row_id)
  WHERE feature_no <> 0),
forests AS (
  SELECT row_id, model_no, (avg(p_somatic) > 0.5)::INTEGER AS vote
  FROM walk JOIN saved_forests USING (node_id) WHERE feature_no = 0 GROUP BY ALL)
SELECT row_id, list(vote ORDER BY model_no) AS ballots, sum(vote)::INTEGER AS votes,
  (votes >= 3)::INTEGER AS pred
FROM forests GROUP BY row_id
