-- uses: clean_calls
SELECT DISTINCT chrom, pos, t_ref_count AS n_ref, t_alt_count AS n_alt FROM clean_calls
