SELECT *,
  CASE WHEN contains(chrom, 'GL') OR chrom = 'MT' THEN 'dropped_contig'
       WHEN is_artifact THEN 'artifact'
       WHEN NOT regexp_full_match(chrom, '[1-9]|1[0-9]|2[0-2]|X|Y') THEN 'unknown_contig'
       ELSE 'passing' END AS fate,
  CASE chrom WHEN 'X' THEN 23 WHEN 'Y' THEN 24 ELSE try_cast(chrom AS INTEGER) END AS chrom_no
FROM (
  SELECT
    CASE regexp_replace(contig, '^chr', '') WHEN '23' THEN 'X' WHEN '24' THEN 'Y'
         ELSE regexp_replace(contig, '^chr', '') END AS chrom,
    position AS pos, ref_allele AS ref, alt_allele AS alt, tumor_name AS sample_id, total_reads,
    CASE WHEN isfinite(tumor_power) THEN tumor_power END AS tumor_power,
    CASE WHEN isfinite(contaminant_lod) THEN contaminant_lod END AS contaminant_lod,
    t_ref_count, t_alt_count, t_ref_sum, t_alt_sum, n_ref_count, n_alt_count, n_ref_sum, n_alt_sum,
    CASE WHEN isfinite(t_lod_fstar) THEN t_lod_fstar END AS t_lod_fstar,
    CASE WHEN isfinite(tumor_f) THEN tumor_f END AS tumor_f,
    judgement, coalesce(failure_reasons, '') AS failure_reasons, context,
    cancer_type, file_name, called_at, arrived_at,
    regexp_matches(coalesce(failure_reasons, ''),
      'clustered_read_position|fstar_tumor_lod|nearby_gap_events|seen_in_panel_of_normals|'
      || 'poor_mapping_region_alternate_allele_mapq|poor_mapping_region_mapq0|'
      || 'possible_contamination|strand_artifact|triallelic_site') AS is_artifact
  FROM call_stats)
