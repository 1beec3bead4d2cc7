-- uses: population_records, site_annotations, contigs
WITH records AS MATERIALIZED (
  SELECT row_number() OVER () AS record_no, * FROM (
    SELECT 'population' AS resource, chrom, pos, source, ref, alt, info FROM population_records
    UNION ALL BY NAME
    SELECT 'annotation' AS resource, chrom, pos, alt, variant_class FROM site_annotations
    UNION ALL BY NAME
    SELECT 'panel' AS resource, chrom, pos, panel AS source,
      bins[1] AS bin_1, bins[2] AS bin_2, bins[3] AS bin_3, bins[4] AS bin_4,
      bins[5] AS bin_5, bins[6] AS bin_6, bins[7] AS bin_7, bins[8] AS bin_8
    FROM panel_histogram JOIN contigs USING (chrom_no))),
hits AS (
  SELECT DISTINCT gene, record_no
  FROM gene_features g JOIN records r ON g.chrom = r.chrom AND pos BETWEEN start_pos AND end_pos
  WHERE gene IN (SELECT p.gene FROM pseudogenes p))
SELECT * EXCLUDE (record_no) FROM hits JOIN records USING (record_no)
