-- Word counts per 5-second batch, stamped with the batch end.
WITH t AS (SELECT seq, arrived_at, line, regexp_replace(line, ',+$', '') AS s FROM word_lines),
toks AS (
  SELECT arrived_at, unnest(CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ',') END) AS word
  FROM t
)
SELECT word, count(*) AS count, make_timestamptz(epoch_us(arrived_at) // 5000000 * 5000000 + 5000000) AS ts
FROM toks GROUP BY make_timestamptz(epoch_us(arrived_at) // 5000000 * 5000000 + 5000000), word
