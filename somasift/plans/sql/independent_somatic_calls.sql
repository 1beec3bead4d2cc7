-- uses: independent_vectors as to_score, forest_votes
SELECT chrom, pos, alt, sample_id, max(votes) AS votes
FROM to_score JOIN forest_votes USING (row_id) WHERE pred = 1 GROUP BY ALL
