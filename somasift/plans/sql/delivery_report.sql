-- uses: delivered_line_verdicts
SELECT file_name, f.kind, status,
  CASE status WHEN 'missing_columns' THEN array_to_string(lacking, ',') END AS missing_columns,
  count(verdict) AS n_data_lines,
  count(*) FILTER (verdict = 'wrong_width') AS n_wrong_width,
  count(*) FILTER (verdict = 'missing_key') AS n_missing_key,
  count(*) FILTER (verdict = 'bad_number') AS n_bad_number,
  count(*) FILTER (verdict = 'good') AS n_good
FROM delivered_files f LEFT JOIN delivered_line_verdicts USING (file_name)
GROUP BY file_name, f.kind, status, lacking
