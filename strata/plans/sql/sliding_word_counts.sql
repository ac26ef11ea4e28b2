-- Word counts over [e - 6 s, e) for every e on a 4-second grid.
WITH t AS (SELECT seq, arrived_at, line, regexp_replace(line, ',+$', '') AS s FROM word_lines),
toks AS (
  SELECT arrived_at, unnest(CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ',') END) AS word
  FROM t
)
, ends AS (
  SELECT word, epoch_us(arrived_at) // 4000000 * 4000000 + 4000000 AS e1, epoch_us(arrived_at) AS us FROM toks
),
both_windows AS (
  SELECT word, e1 AS e FROM ends
  UNION ALL SELECT word, e1 + 4000000 FROM ends WHERE us >= e1 + 4000000 - 6000000
)
SELECT make_timestamptz(e) AS window_end, word, count(*) AS count FROM both_windows GROUP BY 1, 2
