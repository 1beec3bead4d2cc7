-- uses: frequency_values
SELECT source, chrom, pos, ref, alt, (count(af_text) > 0)::INTEGER AS present,
  max(CASE WHEN regexp_full_match(af_text, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
           THEN try_cast(af_text AS DOUBLE) END) AS af,
  count(*) AS n_records
FROM (
  SELECT *,
    CASE source WHEN 'dbsnp' THEN string_split(listed, ',')[2]
                WHEN 'esp' THEN string_split(listed, ',')[3] ELSE listed END AS af_text
  FROM frequency_values)
GROUP BY ALL
