-- uses: site_annotations, computed_annotations
SELECT *, 'stored' AS origin FROM site_annotations
UNION ALL
SELECT * EXCLUDE (ref), (variant_class IN ('IGR', 'Intron', 'RNA', 'lincRNA'))::INTEGER, 'computed'
FROM computed_annotations ANTI JOIN site_annotations USING (chrom, pos, alt)
