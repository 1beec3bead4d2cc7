-- uses: calls_per_cancer_type as grouped_calls, grouped_model_features
WITH cells AS (
  SELECT grp, feature, raw, coalesce(raw, avg(raw) OVER (PARTITION BY grp, feature), 0) AS filled
  FROM (SELECT DISTINCT * FROM grouped_model_features)
  UNPIVOT INCLUDE NULLS (raw FOR feature IN (
    COLUMNS(* EXCLUDE (grp, chrom, pos, ref, alt, sample_id, judgement, is_real_keep)))))
SELECT grp AS cancer_type, feature, count(*) AS n_rows, count(*) - count(raw) AS n_filled,
  avg(filled) AS mean_value, min(filled) AS min_value, max(filled) AS max_value
FROM cells GROUP BY ALL
