-- uses: clean_calls, genome_bases
WITH letters AS (
  SELECT *, unnest(generate_series(1, length(ref))) AS i
  FROM (SELECT DISTINCT chrom, pos, ref FROM clean_calls)),
verdicts AS (
  SELECT l.chrom, l.pos, ref, bool_and(ref[i] IN (base, lower(base))) AS agrees
  FROM letters l JOIN genome_bases b ON b.chrom = l.chrom AND b.pos = l.pos + i - 1
  WHERE base <> 'N' GROUP BY ALL HAVING count(*) = length(ref))
SELECT sample_id, count(*) AS n_calls, count(*) FILTER (agrees) AS n_match,
  count(*) FILTER (NOT agrees) AS n_mismatch, count(*) - count(agrees) AS n_unknown,
  n_mismatch / nullif(count(agrees), 0) AS mismatch_share
FROM clean_calls LEFT JOIN verdicts USING (chrom, pos, ref) GROUP BY sample_id
