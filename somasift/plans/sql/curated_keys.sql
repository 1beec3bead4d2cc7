SELECT
  CASE regexp_replace(chromosome, '^chr', '') WHEN '23' THEN 'X' WHEN '24' THEN 'Y'
       ELSE regexp_replace(chromosome, '^chr', '') END AS chrom,
  start_position AS pos, tumor_sample_barcode AS sample_id, arrived_at
FROM curated_maf
WHERE chromosome IS NOT NULL AND start_position IS NOT NULL AND tumor_sample_barcode IS NOT NULL
