-- uses: token_histograms
SELECT panel, chrom_no, pos, sum(COLUMNS('^bin_.'))::BIGINT AS "\0",
  sum(n_normals)::BIGINT AS n_added,
  CASE WHEN count(*) = 2 THEN 'updated' WHEN n_added > 0 THEN 'inserted'
       ELSE 'unchanged' END AS change
FROM (
  SELECT panel, chrom_no, pos, COLUMNS('^bin_.'), n_normals
  FROM token_histograms JOIN contigs USING (chrom)
  UNION ALL
  SELECT panel, chrom_no, pos,
    bins[1], bins[2], bins[3], bins[4], bins[5], bins[6], bins[7], bins[8], 0
  FROM panel_histogram)
GROUP BY panel, chrom_no, pos
