WITH listed AS (
  SELECT cancer_type, tumor_name, count(*) OVER (PARTITION BY cancer_type) AS n_of_type,
    list_distinct([trim(r, ' ') FOR r IN string_split(failure_reasons, ',') IF trim(r, ' ') <> ''])
      AS reasons
  FROM call_stats)
SELECT cancer_type, reason,
  regexp_matches(reason,
    'clustered_read_position|fstar_tumor_lod|nearby_gap_events|seen_in_panel_of_normals|'
    || 'poor_mapping_region_alternate_allele_mapq|poor_mapping_region_mapq0|'
    || 'possible_contamination|strand_artifact|triallelic_site') AS is_artifact,
  count(*) AS n_rows, count(*) FILTER (len(reasons) = 1) AS n_only,
  count(DISTINCT tumor_name) AS n_samples, n_rows / any_value(n_of_type) AS row_share
FROM (SELECT *, unnest(reasons) AS reason FROM listed) GROUP BY cancer_type, reason
