-- uses: clean_calls, contigs
SELECT chrom, pos, ref, alt, sample_id, chrom_no,
  rank() OVER (ORDER BY chrom_no, pos) AS call_rank,
  dense_rank() OVER (ORDER BY chrom_no, pos) AS locus_rank
FROM clean_calls JOIN contigs USING (chrom)
