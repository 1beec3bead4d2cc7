-- uses: labelled_calls, delivered_calls, delivered_curated_loci
WITH newest AS (
  SELECT c.* EXCLUDE (file_name, line_no) REPLACE (
    CASE regexp_replace(chrom, '^chr', '') WHEN '23' THEN 'X' WHEN '24' THEN 'Y'
         ELSE regexp_replace(chrom, '^chr', '') END AS chrom,
    coalesce(failure_reasons, '') AS failure_reasons)
  FROM delivered_calls c JOIN delivered_files USING (file_name)
  QUALIFY rank() OVER (PARTITION BY sample_id ORDER BY arrived_at DESC, file_name DESC) = 1),
accepted AS (
  SELECT chrom, pos, sample_id FROM delivered_curated_loci
  UNION
  SELECT chrom, pos, sample_id FROM curated_keys ANTI JOIN delivered_curated_loci USING (sample_id))
SELECT *, 'stored' AS origin FROM labelled_calls ANTI JOIN newest USING (sample_id)
UNION ALL
SELECT DISTINCT n.*, (a.pos IS NOT NULL)::INTEGER, 'delivered'
FROM newest n LEFT JOIN accepted a USING (chrom, pos, sample_id)
WHERE regexp_full_match(chrom, '[1-9]|1[0-9]|2[0-2]|X|Y') AND NOT regexp_matches(failure_reasons,
  'clustered_read_position|fstar_tumor_lod|nearby_gap_events|seen_in_panel_of_normals|'
  || 'poor_mapping_region_alternate_allele_mapq|poor_mapping_region_mapq0|'
  || 'possible_contamination|strand_artifact|triallelic_site')
