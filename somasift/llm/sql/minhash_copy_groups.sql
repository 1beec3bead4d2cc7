WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents),
places AS (
  SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
  FROM texts),
shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER in_text,
    lead(word, 2) OVER in_text, lead(word, 3) OVER in_text) AS shingle
  FROM places WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
  QUALIFY place = 0 OR place + 4 <= n_words),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
  SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size
  HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (
  SELECT doc_id, doc_id AS origin FROM documents
  UNION
  SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other)
SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(origin) AS component_id,
  doc_id = min(origin) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
