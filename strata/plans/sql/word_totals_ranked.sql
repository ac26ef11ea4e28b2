-- All word totals with their 1-based rank by count descending, then word.
WITH t AS (SELECT line, regexp_replace(line, ',+$', '') AS s FROM word_lines),
toks AS (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ',') END) AS word
  FROM t
),
c AS (SELECT word, count(*) AS count FROM toks GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM c
