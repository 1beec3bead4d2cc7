-- uses: ready_rows
SELECT row_id, set_name,
  coalesce(
    COLUMNS(* EXCLUDE (row_id, set_name, is_somatic)),
    avg(CASE WHEN starts_with(set_name, 'train_')
             THEN COLUMNS(* EXCLUDE (row_id, set_name, is_somatic)) END) OVER (),
    0) AS "\0",
  is_somatic,
  (31 - list_count([*COLUMNS(* EXCLUDE (row_id, set_name, is_somatic))]))::INTEGER AS n_filled
FROM ready_rows
