-- uses: clean_calls
SELECT DISTINCT chrom, pos, n_ref_count AS n_ref, n_alt_count AS n_alt FROM clean_calls
