-- Video records with at least nine TAB fields, category spaces removed, related ids joined by '&'.
WITH t AS (SELECT line_id, line, regexp_replace(line, '\t+$', '') AS s FROM video_lines),
p AS (SELECT line_id, CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, chr(9)) END AS parts FROM t)
SELECT line_id,
       array_to_string(parts[1:3] || [replace(parts[4], ' ', '')] || parts[5:9], chr(9)) || chr(9)
         || array_to_string(parts[10:], '&') AS line
FROM p WHERE len(parts) >= 9
