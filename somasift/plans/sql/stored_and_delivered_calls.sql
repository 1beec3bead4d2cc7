-- uses: standard_calls, delivered_calls
SELECT * EXCLUDE (line_no) REPLACE (
  CASE regexp_replace(chrom, '^chr', '') WHEN '23' THEN 'X' WHEN '24' THEN 'Y'
       ELSE regexp_replace(chrom, '^chr', '') END AS chrom,
  coalesce(failure_reasons, '') AS failure_reasons)
FROM delivered_calls
UNION ALL BY NAME
SELECT * EXCLUDE (cancer_type, called_at, arrived_at, is_artifact, fate, chrom_no)
FROM standard_calls
