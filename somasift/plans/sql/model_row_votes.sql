-- uses: voted_calls
SELECT * EXCLUDE (ballots) FROM voted_calls
