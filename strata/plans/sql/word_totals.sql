-- Occurrences of every comma-separated token; trailing empty tokens are dropped.
WITH t AS (SELECT line, regexp_replace(line, ',+$', '') AS s FROM word_lines),
toks AS (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ',') END) AS word
  FROM t
)
SELECT word, count(*) AS count FROM toks GROUP BY word
