-- Totals of every token and seed word: seed plus occurrences.
WITH t AS (SELECT seq, arrived_at, line, regexp_replace(line, ',+$', '') AS s FROM word_lines),
toks AS (
  SELECT arrived_at, unnest(CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ',') END) AS word
  FROM t
)
, occ AS (SELECT word, count(*) AS n FROM toks GROUP BY word),
seeds AS (SELECT * FROM (VALUES ('dummy', 100), ('source', 32)) s(word, seed))
SELECT coalesce(o.word, s.word) AS word, CAST(coalesce(o.n, 0) + coalesce(s.seed, 0) AS BIGINT) AS total
FROM occ o FULL JOIN seeds s ON o.word = s.word
