SELECT contig,
  CASE regexp_replace(contig, '^chr', '') WHEN '23' THEN 'X' WHEN '24' THEN 'Y'
       ELSE regexp_replace(contig, '^chr', '') END AS chrom,
  count(*) AS n_calls
FROM call_stats GROUP BY contig
