-- Token occurrences with their position in the line, except the punctuation blacklist.
WITH t AS (SELECT seq, line, regexp_replace(line, ',+$', '') AS s FROM word_lines),
a AS (SELECT seq, CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ',') END AS arr FROM t),
toks AS (SELECT seq, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos, unnest(arr) AS word FROM a)
SELECT seq, pos, word FROM toks WHERE word NOT IN ('?', '!', '*')
