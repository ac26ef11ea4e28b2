-- Word counts per 5-second batch, stamped with the batch end in epoch milliseconds.
WITH t AS (SELECT seq, arrived_at, line, regexp_replace(line, ',+$', '') AS s FROM word_lines),
toks AS (
  SELECT arrived_at, unnest(CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ',') END) AS word
  FROM t
)
SELECT epoch_us(arrived_at) // 5000000 * 5000 + 5000 AS ts, word, CAST(count(*) AS INTEGER) AS count
FROM toks GROUP BY 1, 2
