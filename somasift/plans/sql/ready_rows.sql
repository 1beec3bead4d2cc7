SELECT * RENAME (genome1000_af AS thousand_af, genome1000 AS thousand,
                 variant_classification AS classification_to_remove)
FROM (
  SELECT row_id, set_name,
    CASE WHEN isfinite(COLUMNS(* EXCLUDE (row_id, set_name, is_somatic)))
         THEN COLUMNS(* EXCLUDE (row_id, set_name, is_somatic)) END AS "\0",
    is_somatic
  FROM feature_matrix)
