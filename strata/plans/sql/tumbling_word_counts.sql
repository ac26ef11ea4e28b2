-- Word counts per 5-second window of arrival time.
WITH t AS (SELECT seq, arrived_at, line, regexp_replace(line, ',+$', '') AS s FROM word_lines),
toks AS (
  SELECT arrived_at, unnest(CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ',') END) AS word
  FROM t
)
SELECT make_timestamptz(epoch_us(arrived_at) // 5000000 * 5000000) AS window_start, word, count(*) AS count
FROM toks GROUP BY 1, 2
