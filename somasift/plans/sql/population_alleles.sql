-- uses: population_records
SELECT chrom, pos, ref, item AS alt,
  CASE sign(length(item) - length(ref)) WHEN 1 THEN 'INS' WHEN -1 THEN 'DEL'
       ELSE coalesce(['SNP', 'DNP', 'TNP'][length(ref)], 'ONP') END AS variant_type,
  (length(item) - length(ref))::INTEGER AS length_change, count(DISTINCT source) AS n_sources
FROM (SELECT *, unnest(string_split(alt, ',')) AS item FROM population_records)
WHERE item NOT IN ('', '.', '*') GROUP BY chrom, pos, ref, item
