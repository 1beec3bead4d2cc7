-- uses: delivered_line_verdicts
SELECT
  CASE regexp_replace(v[1], '^chr', '') WHEN '23' THEN 'X' WHEN '24' THEN 'Y'
       ELSE regexp_replace(v[1], '^chr', '') END AS chrom,
  v[2]::BIGINT AS pos, v[3] AS sample_id, count(*) AS n_lines
FROM delivered_line_verdicts WHERE kind = 'maf' AND verdict = 'good' GROUP BY ALL
