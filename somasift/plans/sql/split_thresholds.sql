-- uses: ready_values
WITH RECURSIVE counted AS MATERIALIZED (
  SELECT feature, x + 0.0 AS x, count(*) AS n, sum(is_somatic) AS somatic FROM ready_values
  WHERE starts_with(set_name, 'train_') AND x IS NOT NULL AND is_somatic IS NOT NULL
  GROUP BY ALL),
-- A cut of group 0 at minus infinity leaves all rows in group 1.
cuts AS (
  SELECT DISTINCT feature, 0 AS group_no, '-inf'::DOUBLE AS threshold, 0::BIGINT AS n_below,
    0::BIGINT AS n_above, 0::BIGINT AS somatic_below, 0::BIGINT AS somatic_above,
    '-inf'::DOUBLE AS low, 'inf'::DOUBLE AS high
  FROM counted
  UNION ALL
  SELECT * EXCLUDE (impurity) FROM (
    SELECT *, 2 * (somatic_below * (1 - somatic_below / n_below)
      + somatic_above * (1 - somatic_above / n_above)) / (n_below + n_above) AS impurity
    FROM (
      SELECT feature, group_no, (x + lead(x) OVER upward) / 2 AS threshold,
        (sum(n) OVER upward)::BIGINT AS n_below,
        (sum(n) OVER whole - sum(n) OVER upward)::BIGINT AS n_above,
        (sum(somatic) OVER upward)::BIGINT AS somatic_below,
        (sum(somatic) OVER whole - sum(somatic) OVER upward)::BIGINT AS somatic_above, low, high
      FROM (
        SELECT feature, 2 * group_no + (x > threshold)::INTEGER AS group_no, x, n, somatic,
          if(x > threshold, threshold, c.low) AS low, if(x > threshold, c.high, threshold) AS high
        FROM cuts c JOIN counted USING (feature) WHERE x > c.low AND x <= c.high)
      WINDOW whole AS (PARTITION BY feature, group_no),
        upward AS (PARTITION BY feature, group_no ORDER BY x))
    WHERE n_above > 0 AND somatic_below + somatic_above BETWEEN 1 AND n_below + n_above - 1
    QUALIFY impurity <= min(impurity) OVER (PARTITION BY feature, group_no) + 1e-12)
  QUALIFY threshold = min(threshold) OVER (PARTITION BY feature, group_no) AND group_no < 32)
SELECT * EXCLUDE (low, high) FROM cuts WHERE group_no > 0
