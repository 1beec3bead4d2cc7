-- uses: sample_scores
WITH fenced AS (
  SELECT metric, score, quantile_cont(score, 0.25) OVER m AS q1,
    quantile_cont(score, 0.5) OVER m AS median, quantile_cont(score, 0.75) OVER m AS q3,
    greatest(q1 - score, score - q3) - 1.5 * (q3 - q1) > 1e-9 AS outlier
  FROM sample_scores UNPIVOT (score FOR metric IN ("precision", recall))
  WINDOW m AS (PARTITION BY metric))
SELECT metric, count(*) AS n_samples, avg(score) AS mean_score, q1, median, q3,
  min(score) FILTER (NOT outlier) AS whisker_low, max(score) FILTER (NOT outlier) AS whisker_high,
  count(*) FILTER (outlier) AS n_outliers
FROM fenced GROUP BY ALL
