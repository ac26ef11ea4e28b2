-- Distinct videos and total views per category name over the distinct cleaned records.
WITH t AS (SELECT line, regexp_replace(line, '\t+$', '') AS s FROM video_lines),
p AS (SELECT CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, chr(9)) END AS parts FROM t),
c AS (
  SELECT DISTINCT
    array_to_string(parts[1:3] || [replace(parts[4], ' ', '')] || parts[5:9], chr(9)) || chr(9)
      || array_to_string(parts[10:], '&') AS clean,
    parts[1] AS video_id, replace(parts[4], ' ', '') AS cats,
    CASE WHEN regexp_full_match(parts[6], '[0-9]+') THEN TRY_CAST(parts[6] AS BIGINT) END AS views
  FROM p WHERE len(parts) >= 9
),
e AS (SELECT DISTINCT clean, video_id, views, unnest(string_split(cats, '&')) AS category FROM c)
SELECT category, count(DISTINCT video_id) AS videos, CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views
FROM e WHERE category <> '' GROUP BY category
