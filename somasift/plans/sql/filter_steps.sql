-- uses: refiltered_calls, labelled_calls
WITH curated AS (
  SELECT DISTINCT chrom, pos, alt, sample_id FROM labelled_calls WHERE is_real_keep = 1),
counted AS (
  SELECT n::INTEGER AS stage_no,
    ['vote', 'realignment', 'duplicates', 'panel', 'population', 'noncoding', 'rna_editing',
     'pseudogene'][n + 1] AS stage,
    count(*) FILTER (removed_at = n) AS n_removed, count(*) FILTER (removed_at > n) AS n_kept,
    count(*) FILTER (removed_at > n AND is_real_keep = 1) AS tp, n_kept - tp AS fp,
    (SELECT count(*) FROM curated) - tp AS fn
  FROM range(8) stages(n) LEFT JOIN refiltered_calls ON true GROUP BY n)
SELECT *, coalesce(tp / nullif(n_kept, 0), 0) AS "precision",
  coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM counted
