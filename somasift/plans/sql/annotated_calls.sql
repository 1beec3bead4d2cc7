-- uses: clean_calls, site_annotations
SELECT * REPLACE (coalesce(classification_to_remove, 0) AS classification_to_remove)
FROM clean_calls LEFT JOIN site_annotations USING (chrom, pos, alt)
