-- uses: classed_calls, contigs
SELECT sample_id, chrom AS first_chrom, pos AS first_pos, n_calls,
  (ntile(5) OVER (ORDER BY chrom_no, pos, sample_id))::INTEGER AS fold
FROM (
  SELECT *, count(*) OVER (PARTITION BY sample_id) AS n_calls
  FROM classed_calls JOIN contigs USING (chrom) WHERE call_class <> 'noise'
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY chrom_no, pos) = 1)
