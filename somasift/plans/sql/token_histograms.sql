-- uses: contigs
SELECT panel, chrom, pos,
  count(*) FILTER (token = 1) AS bin_1, count(*) FILTER (token = 2) AS bin_2,
  count(*) FILTER (token = 3) AS bin_3, count(*) FILTER (token = 4) AS bin_4,
  count(*) FILTER (token = 5) AS bin_5, count(*) FILTER (token = 6) AS bin_6,
  count(*) FILTER (token = 7) AS bin_7, count(*) FILTER (token = 8) AS bin_8,
  count(*) AS n_normals
FROM (
  SELECT panel, chrom_no, pos, normal_id, max(token) AS token
  FROM panel_tokens WHERE token BETWEEN 1 AND 8 GROUP BY ALL)
JOIN contigs USING (chrom_no) GROUP BY ALL
