SELECT n::INTEGER AS chrom_no,
  CASE n WHEN 23 THEN 'X' WHEN 24 THEN 'Y' ELSE n::VARCHAR END AS chrom
FROM range(1, 25) t(n)
