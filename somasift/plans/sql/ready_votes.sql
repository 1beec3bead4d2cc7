-- uses: ready_vectors as to_score, forest_votes
SELECT row_id, set_name, ballots[1] AS vote_1, ballots[2] AS vote_2, ballots[3] AS vote_3,
  ballots[4] AS vote_4, ballots[5] AS vote_5, votes, pred
FROM to_score JOIN forest_votes USING (row_id)
