-- uses: voted_calls, site_annotations
SELECT chrom, pos, ref, alt, gene, variant_class, variant_type, ref_context, gc_content
FROM (SELECT chrom, pos, min(ref) AS ref, alt FROM voted_calls WHERE pred = 1 GROUP BY ALL)
LEFT JOIN site_annotations USING (chrom, pos, alt)
