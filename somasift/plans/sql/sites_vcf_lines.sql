-- uses: cohort_sites, contigs
SELECT 1::BIGINT AS line_no, '##fileformat=VCFv4.0' AS line
UNION ALL SELECT 1 + chrom_no, '##contig=<ID=' || chrom || '>' FROM contigs
UNION ALL SELECT 26, replace('#CHROM POS ID REF ALT QUAL FILTER INFO', ' ', chr(9))
UNION ALL
SELECT 26 + row_number() OVER (ORDER BY chrom_no, pos, alt),
  concat_ws(chr(9), chrom, pos, '.', ref, alt, '.', 'PASS', '.')
FROM cohort_sites JOIN contigs USING (chrom)
