-- uses: calls_in_one_group as grouped_calls, grouped_model_features
SELECT * EXCLUDE (grp) FROM grouped_model_features
