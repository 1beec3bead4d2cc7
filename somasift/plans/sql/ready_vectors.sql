-- uses: ready_rows
SELECT * FROM (
  SELECT row_id, set_name, is_somatic, [*COLUMNS(* EXCLUDE (row_id, set_name, is_somatic))] AS x
  FROM ready_rows)
WHERE list_count(x) = 31
