-- uses: annotated_records
SELECT * EXCLUDE (info) FROM annotated_records
