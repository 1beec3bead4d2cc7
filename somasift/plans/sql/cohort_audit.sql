-- uses: population_matches, sample_folds
WITH loci AS (SELECT DISTINCT chrom_no, pos FROM clean_calls JOIN contigs USING (chrom)),
annotated AS (
  SELECT
    CASE regexp_replace(chrom, '^chr', '') WHEN '23' THEN 'X' WHEN '24' THEN 'Y'
         ELSE regexp_replace(chrom, '^chr', '') END AS chrom, pos, alt
  FROM annotated_vcf),
checks(check_name, expected, actual) AS (
  SELECT 'one_call_per_key', count(*), count(DISTINCT (chrom, pos, alt, sample_id)) FROM clean_calls
  UNION ALL
  SELECT 'one_population_record', count(*), count(DISTINCT (source, chrom, pos, alt))
  FROM population_matches
  UNION ALL
  SELECT 'annotation_keeps_rows', (SELECT count(*) FROM clean_calls), count(*)
  FROM clean_calls LEFT JOIN annotated USING (chrom, pos, alt)
  UNION ALL
  SELECT 'rna_panel_covers_loci', count(*), count(panel)
  FROM loci LEFT JOIN (FROM panel_histogram WHERE panel = 'RNA') USING (chrom_no, pos)
  UNION ALL
  SELECT 'dna_panel_covers_loci', count(*), count(panel)
  FROM loci LEFT JOIN (FROM panel_histogram WHERE panel = 'DNA') USING (chrom_no, pos)
  UNION ALL
  SELECT 'bins_sum_to_panel_size', count(*), count(*) FILTER (is_full)
  FROM (
    SELECT list_sum(bins) = max(list_sum(bins)) OVER (PARTITION BY panel) AS is_full
    FROM panel_histogram)
  UNION ALL
  SELECT 'enough_training_samples', 100, least(100, count(DISTINCT sample_id)) FROM clean_calls
  UNION ALL
  SELECT 'every_sample_has_fold', count(DISTINCT sample_id), (SELECT count(*) FROM sample_folds)
  FROM clean_calls)
SELECT *, expected = actual AS ok FROM checks
