-- uses: read_scores
SELECT s.* RENAME (n_ref AS n_ref_count, n_alt AS n_alt_count)
FROM read_scores s SEMI JOIN normal_reads r
  ON r.chrom = s.chrom AND r.pos = s.pos AND r.n_ref IS NOT DISTINCT FROM s.n_ref
  AND r.n_alt IS NOT DISTINCT FROM s.n_alt
