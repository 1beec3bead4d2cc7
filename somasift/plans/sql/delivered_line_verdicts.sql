-- uses: delivered_files
WITH data_lines AS (
  SELECT f.*, line_no, string_split(regexp_replace(line, '\r\z', ''), chr(9)) AS cells
  FROM delivery_lines JOIN delivered_files f USING (file_name)
  WHERE line_no > header_no AND line NOT IN ('', chr(13))),
picked AS (
  SELECT *,
    [CASE WHEN cell NOT IN ('', 'NA', 'NaN', 'nan') THEN cell END
     FOR cell IN [cells[list_position(names, n)] FOR n IN required]] AS v,
    CASE kind WHEN 'maf' THEN 3 ELSE 5 END AS n_keys,
    CASE kind WHEN 'maf' THEN [2] ELSE [2, 6, 9, 10, 11, 12, 13, 14, 15, 16] END AS wholes,
    CASE kind WHEN 'maf' THEN [] ELSE [7, 8, 17, 18] END AS decimals
  FROM data_lines)
SELECT file_name, kind, arrived_at, line_no, v,
  CASE WHEN status <> 'ok' THEN status
       WHEN len(cells) <> len(names) THEN 'wrong_width'
       WHEN list_count(v[1:n_keys]) < n_keys THEN 'missing_key'
       WHEN list_contains(
         [regexp_full_match(v[i], '-?[0-9]{1,18}') FOR i IN wholes]
         || [regexp_full_match(v[i], '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') FOR i IN decimals],
         false) THEN 'bad_number'
       ELSE 'good' END AS verdict
FROM picked
