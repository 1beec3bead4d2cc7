-- uses: ready_vectors as to_score, forest_votes
SELECT set_name, count(*) AS n_rows,
  count(*) FILTER (said = 1 AND is_somatic = 1) AS tp,
  count(*) FILTER (said = 1 AND is_somatic = 0) AS fp,
  count(*) FILTER (said = 0 AND is_somatic = 1) AS fn,
  count(*) FILTER (said = 0 AND is_somatic = 0) AS tn,
  coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
  coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM (
  SELECT *, coalesce(ballots[try_cast(set_name[5:] AS INTEGER)], pred) AS said
  FROM to_score JOIN forest_votes USING (row_id))
WHERE is_somatic IS NOT NULL AND NOT starts_with(set_name, 'train_') GROUP BY set_name
