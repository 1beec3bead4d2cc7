-- uses: standard_calls
SELECT * EXCLUDE (is_artifact, fate, chrom_no) FROM standard_calls WHERE fate <> 'dropped_contig'
