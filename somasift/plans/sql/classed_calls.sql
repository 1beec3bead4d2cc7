-- uses: labelled_calls
SELECT *,
  CASE WHEN is_real_keep = 1 THEN 'somatic' WHEN judgement = 'KEEP' THEN 'noise'
       ELSE 'germline' END AS call_class
FROM labelled_calls
