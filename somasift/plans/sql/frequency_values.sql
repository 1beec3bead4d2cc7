-- uses: population_records
SELECT *,
  [e[length(mark) + 1:] FOR e IN string_split(info, ';') IF starts_with(e, mark)][1] AS listed
FROM (
  SELECT *, CASE source WHEN 'dbsnp' THEN 'CAF=' WHEN 'esp' THEN 'MAF=' ELSE 'AF=' END AS mark
  FROM population_records)
