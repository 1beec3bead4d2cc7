-- uses: somatic_calls, enriched_calls, population_frequencies
WITH recounts AS (
  SELECT plain AS chrom, pos, alt, sample_id, max(realigned_alt_count) AS realigned,
    max(dedup_alt_count) AS deduplicated
  FROM (SELECT *, regexp_replace(chrom, '^chr', '') AS bare,
          CASE bare WHEN '23' THEN 'X' WHEN '24' THEN 'Y' ELSE bare END AS plain FROM read_recounts)
  GROUP BY plain, pos, alt, sample_id),
in_panels AS (
  SELECT DISTINCT chrom, pos, alt, sample_id, true AS is_in_panel FROM enriched_calls
  WHERE log_like_rna >= -2.5 OR log_like_dna >= -2.5),
common AS (
  SELECT chrom, pos, ref, alt, true AS is_common FROM population_frequencies
  WHERE source = 'gnomad' AND af > 0.05),
edited AS (
  SELECT DISTINCT CASE bare WHEN '23' THEN 'X' WHEN '24' THEN 'Y' ELSE bare END AS chrom, pos,
    true AS is_edited
  FROM (SELECT pos, regexp_replace(chrom, '^chr', '') AS bare FROM rna_editing_sites))
SELECT chrom, pos, ref, alt, sample_id, is_real_keep, CASE
  WHEN realigned < 3 THEN 1
  WHEN deduplicated < 3 THEN 2
  WHEN is_in_panel THEN 3
  WHEN is_common THEN 4
  WHEN classification_to_remove = 1 THEN 5
  WHEN is_edited THEN 6
  WHEN gene IN (SELECT p.gene FROM pseudogenes p) THEN 7
  ELSE 8 END AS removed_at
FROM somatic_calls
LEFT JOIN recounts USING (chrom, pos, alt, sample_id)
LEFT JOIN in_panels USING (chrom, pos, alt, sample_id)
LEFT JOIN common USING (chrom, pos, ref, alt)
LEFT JOIN edited USING (chrom, pos)
