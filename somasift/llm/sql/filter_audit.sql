WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
    regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
  FROM documents),
judged AS (
  SELECT part, quality, toxic, concat(
    CASE WHEN len(words) < 50 THEN 'A' END,
    CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
    CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body) THEN 'C' END,
    CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
    CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END) AS failed
  FROM texts LEFT JOIN labels USING (doc_id)),
kinds AS (SELECT *, count(*) AS n FROM judged GROUP BY ALL),
spellings AS (
  SELECT list_transform([1, 5, 25, 125, 625], lambda p: 'ABCDE'[number // p % 5 + 1]) AS letters
  FROM range(3125) numbers(number)),
steps AS (
  SELECT letters, unnest(range(1, 6))::INTEGER AS step FROM spellings
  WHERE list_unique(letters) = 5),
runs AS (
  SELECT *, contains(failed, letters[step]) AS fails, coalesce(
    list_position(list_transform(letters, lambda l: contains(failed, l)), true), 6) AS removed_at
  FROM kinds, steps),
counted AS (
  SELECT part, array_to_string(letters, '') AS filter_order, step,
    sum(n * (removed_at > step)::INTEGER)::BIGINT AS kept,
    sum(n * (removed_at = step)::INTEGER)::BIGINT AS removed,
    sum(n * (fails AND removed_at < step)::INTEGER)::BIGINT AS redundant,
    sum(n * (failed = letters[step])::INTEGER)::BIGINT AS unique_fails,
    sum(CASE WHEN removed_at = step AND quality = 1 THEN n ELSE 0 END)::BIGINT AS good_lost,
    sum(CASE WHEN removed_at = step AND toxic = 1 THEN n ELSE 0 END)::BIGINT AS toxic_lost
  FROM runs GROUP BY ALL)
SELECT *, sum(removed) OVER (PARTITION BY part, filter_order[step])::BIGINT AS shapley,
  filter_order[step] AS "filter"
FROM counted
