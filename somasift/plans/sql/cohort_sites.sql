-- uses: clean_calls
SELECT chrom, pos, min(ref) AS ref, alt, count(*) AS n_calls FROM clean_calls GROUP BY ALL
