-- uses: site_regions, site_contexts
SELECT chrom, pos, ref, alt, gene, variant_class,
  CASE sign(length(alt) - length(ref)) WHEN 1 THEN 'INS' WHEN -1 THEN 'DEL'
       ELSE coalesce(['SNP', 'DNP', 'TNP'][length(ref)], 'ONP') END AS variant_type,
  ref_context, gc_content
FROM site_regions JOIN site_contexts USING (chrom, pos, ref, alt)
