-- Per 2-second window, counts of words not on the punctuation blacklist.
WITH t AS (SELECT seq, arrived_at, line, regexp_replace(line, ',+$', '') AS s FROM word_lines),
toks AS (
  SELECT arrived_at, unnest(CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ',') END) AS word
  FROM t
)
SELECT make_timestamptz(epoch_us(arrived_at) // 2000000 * 2000000) AS batch_start, word, count(*) AS count
FROM toks WHERE word NOT IN ('?', '!', '*') GROUP BY 1, 2
