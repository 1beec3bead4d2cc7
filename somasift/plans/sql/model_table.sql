-- uses: filled_model_rows
SELECT * EXCLUDE (row_id) FROM filled_model_rows
