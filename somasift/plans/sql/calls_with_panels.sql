-- uses: panel_evidence
SELECT c.*, COLUMNS('^(log_like|pon)_')
FROM clean_calls c JOIN panel_evidence p
  ON p.chrom = c.chrom AND p.pos = c.pos AND p.n_ref_count IS NOT DISTINCT FROM c.n_ref_count
  AND p.n_alt_count IS NOT DISTINCT FROM c.n_alt_count
