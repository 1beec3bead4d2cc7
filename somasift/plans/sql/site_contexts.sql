-- uses: cohort_sites, genome_bases
SELECT s.chrom, s.pos, ref, alt,
  string_agg(base, '' ORDER BY near) FILTER (abs(near - s.pos) <= 10) AS ref_context,
  count(*) FILTER (base IN ('G', 'C')) / nullif(count(base), 0) AS gc_content
FROM (SELECT *, unnest(generate_series(pos - 200, pos + 200)) AS near FROM cohort_sites) s
LEFT JOIN genome_bases b ON b.chrom = s.chrom AND b.pos = near
GROUP BY s.chrom, s.pos, ref, alt
