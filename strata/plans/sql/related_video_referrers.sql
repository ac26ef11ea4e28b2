-- For every related video id, the number of distinct videos listing it.
WITH t AS (SELECT line, regexp_replace(line, '\t+$', '') AS s FROM video_lines),
p AS (SELECT CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, chr(9)) END AS parts FROM t),
r AS (SELECT parts[1] AS referrer, unnest(parts[10:]) AS video_id FROM p WHERE len(parts) >= 9)
SELECT video_id, count(DISTINCT referrer) AS referrers FROM r WHERE video_id <> '' GROUP BY video_id
