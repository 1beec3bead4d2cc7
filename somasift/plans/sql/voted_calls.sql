-- uses: model_vectors as to_score, forest_votes
SELECT * EXCLUDE (row_id, x) FROM to_score JOIN forest_votes USING (row_id)
