-- uses: standard_calls
SELECT * EXCLUDE (is_artifact, fate) FROM standard_calls WHERE fate = 'passing'
