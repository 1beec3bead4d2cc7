-- uses: ready_values
WITH ranked AS (
  SELECT *,
    rank() OVER (PARTITION BY feature ORDER BY x)
      + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS midrank
  FROM ready_values WHERE x IS NOT NULL AND is_somatic IS NOT NULL)
SELECT feature, count(*) FILTER (is_somatic = 1) AS n_somatic,
  count(*) FILTER (is_somatic = 0) AS n_other,
  avg(x) FILTER (is_somatic = 1) AS mean_somatic, avg(x) FILTER (is_somatic = 0) AS mean_other,
  (sum(midrank) FILTER (is_somatic = 1) - n_somatic * (n_somatic + 1) / 2)
    / nullif(n_somatic * n_other, 0) AS auc
FROM (SELECT DISTINCT feature FROM ready_values) LEFT JOIN ranked USING (feature) GROUP BY feature
