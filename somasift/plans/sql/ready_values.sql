-- uses: ready_rows
SELECT * FROM ready_rows
UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (row_id, set_name, is_somatic))))
