-- uses: classed_calls, genome_bases
WITH flanked AS MATERIALIZED (
  SELECT call_class, ref, alt, l.base AS left_base, r.base AS right_base
  FROM classed_calls c
  LEFT JOIN genome_bases l ON l.chrom = c.chrom AND l.pos = c.pos - 1
  LEFT JOIN genome_bases r ON r.chrom = c.chrom AND r.pos = c.pos + 1)
SELECT call_class,
  CASE WHEN ref IN ('A', 'G') THEN translate(ref || '>' || alt, 'ACGT', 'TGCA')
       ELSE ref || '>' || alt END AS substitution,
  CASE WHEN ref IN ('A', 'G') THEN translate(right_base || ref || left_base, 'ACGT', 'TGCA')
       ELSE left_base || ref || right_base END AS trinucleotide,
  count(*) AS n_calls, count(*) / sum(count(*)) OVER (PARTITION BY call_class) AS class_share
FROM flanked
WHERE ref <> alt
  AND regexp_full_match(concat_ws(' ', ref, alt, left_base, right_base), '([ACGT] ){3}[ACGT]')
GROUP BY 1, 2, 3
