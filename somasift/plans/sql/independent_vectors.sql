-- uses: variant_frequencies, site_annotations, panel_evidence, ready_rows
WITH means AS (
  SELECT [*COLUMNS(*)] AS m FROM (
    SELECT coalesce(avg(COLUMNS(* EXCLUDE (row_id, set_name, is_somatic))), 0)
    FROM ready_rows WHERE starts_with(set_name, 'train_'))),
gapped AS (
  SELECT c.chrom, c.pos, c.alt, sample_id, (SELECT m FROM means) AS m,
    [t_ref_count, t_alt_count, t_lod_fstar, tumor_f, dbsnp_af, coalesce(dbsnp, 0), esp_af,
     coalesce(esp, 0), thousand_af, coalesce(thousand, 0), gnomad_af, coalesce(gnomad, 0),
     coalesce(classification_to_remove, 0), *COLUMNS('^(log_like|pon)_')]::DOUBLE[] AS raw
  FROM clean_calls c
  LEFT JOIN variant_frequencies USING (chrom, pos, ref, alt)
  LEFT JOIN site_annotations USING (chrom, pos, alt)
  JOIN panel_evidence p
    ON p.chrom = c.chrom AND p.pos = c.pos AND p.n_ref_count IS NOT DISTINCT FROM c.n_ref_count
    AND p.n_alt_count IS NOT DISTINCT FROM c.n_alt_count)
SELECT row_number() OVER () AS row_id, chrom, pos, alt, sample_id,
  [coalesce(raw[i], m[i]) FOR i IN range(1, 32)] AS x
FROM gapped
