-- uses: normal_reads, tumor_reads, contigs
WITH all_reads AS (FROM normal_reads UNION FROM tumor_reads),
outcomes AS (
  SELECT *, n_ref + n_alt + 1 AS n, unnest(generate_series(n_alt + 1, n_ref + n_alt + 1)) AS k
  FROM (SELECT DISTINCT n_ref, n_alt FROM all_reads)),
tails AS (
  SELECT n_ref, n_alt,
    sum(exp(ways + k * ln(0.001) + (n - k) * ln(0.999))) AS f3,
    sum(exp(ways + k * ln(0.003) + (n - k) * ln(0.997))) AS f4,
    sum(exp(ways + k * ln(0.03) + (n - k) * ln(0.97))) AS f5,
    sum(exp(ways + k * ln(0.2) + (n - k) * ln(0.8))) AS f6
  FROM (SELECT *, lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) AS ways FROM outcomes)
  GROUP BY ALL)
SELECT panel, chrom, pos, n_ref, n_alt,
  bins[1] AS bin_1, bins[2] AS bin_2, bins[3] AS bin_3, bins[4] AS bin_4,
  bins[5] AS bin_5, bins[6] AS bin_6, bins[7] AS bin_7, bins[8] AS bin_8,
  log10((bin_3 * f3 + bin_4 * f4 + bin_5 * f5 + bin_6 * f6 + bin_7 + bin_8)
        / nullif(list_sum(bins), 0) + 1e-20) AS log_like
FROM (SELECT unnest(['RNA', 'DNA']) AS panel, * FROM all_reads JOIN contigs USING (chrom))
LEFT JOIN panel_histogram USING (panel, chrom_no, pos)
LEFT JOIN tails USING (n_ref, n_alt)
