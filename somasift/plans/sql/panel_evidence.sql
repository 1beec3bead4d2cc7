-- uses: panel_scores
SELECT r.chrom, r.pos, r.n_ref_count, r.n_alt_count,
  r.log_like AS log_like_rna, d.log_like AS log_like_dna,
  r.bin_1 AS pon_rna_1, r.bin_2 AS pon_rna_2, r.bin_3 AS pon_rna_3, r.bin_4 AS pon_rna_4,
  r.bin_5 AS pon_rna_5, r.bin_6 AS pon_rna_6, r.bin_7 AS pon_rna_7, r.bin_8 AS pon_rna_8,
  d.bin_1 AS pon_dna_1, d.bin_2 AS pon_dna_2, d.bin_3 AS pon_dna_3, d.bin_4 AS pon_dna_4,
  d.bin_5 AS pon_dna_5, d.bin_6 AS pon_dna_6, d.bin_7 AS pon_dna_7, d.bin_8 AS pon_dna_8
FROM panel_scores r JOIN panel_scores d
  ON r.chrom = d.chrom AND r.pos = d.pos AND r.n_ref_count IS NOT DISTINCT FROM d.n_ref_count
  AND r.n_alt_count IS NOT DISTINCT FROM d.n_alt_count
WHERE r.panel = 'RNA' AND d.panel = 'DNA'
