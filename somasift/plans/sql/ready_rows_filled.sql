-- uses: ready_rows
SELECT row_id, set_name,
  coalesce(COLUMNS(* EXCLUDE (row_id, set_name, is_somatic)),
           avg(COLUMNS(* EXCLUDE (row_id, set_name, is_somatic))) OVER (), 0) AS "\0",
  is_somatic
FROM ready_rows
