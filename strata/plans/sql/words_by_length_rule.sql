-- Distinct words with their length and partition (4 -> 0, 5 -> 1, 6 -> 2, else 0).
WITH t AS (SELECT line, regexp_replace(line, ',+$', '') AS s FROM word_lines),
toks AS (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ',') END) AS word
  FROM t
),
w AS (SELECT DISTINCT word FROM toks)
SELECT word, CAST(length(word) AS INTEGER) AS len,
       CAST(CASE length(word) WHEN 5 THEN 1 WHEN 6 THEN 2 ELSE 0 END AS INTEGER) AS part
FROM w
