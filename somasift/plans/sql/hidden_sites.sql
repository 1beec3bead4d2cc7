-- uses: frequency_values, population_matches
WITH sites AS (
  SELECT chrom, pos, min(ref) AS ref, alt, count(DISTINCT sample_id) AS n_samples
  FROM clean_calls GROUP BY ALL),
hiding AS (
  SELECT source, s.*, list_position(string_split(r.alt, ','), s.alt) AS i,
    CASE source WHEN 'dbsnp' THEN string_split(listed, ',')[i + 1] WHEN 'esp' THEN NULL
         ELSE string_split(listed, ',')[i] END AS af_text
  FROM sites s JOIN frequency_values r USING (chrom, pos, ref)
  WHERE contains(r.alt, ',') AND i IS NOT NULL)
SELECT source, chrom, pos, ref, alt, count(*) AS n_records, n_samples,
  max(CASE WHEN regexp_full_match(af_text, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
           THEN try_cast(af_text AS DOUBLE) END) AS af
FROM hiding ANTI JOIN population_matches USING (source, chrom, pos, alt) GROUP BY ALL
