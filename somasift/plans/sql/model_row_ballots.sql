-- uses: voted_calls
SELECT * EXCLUDE (ballots, votes, pred), ballots[1] AS vote_1, ballots[2] AS vote_2,
  ballots[3] AS vote_3, ballots[4] AS vote_4, ballots[5] AS vote_5
FROM voted_calls
