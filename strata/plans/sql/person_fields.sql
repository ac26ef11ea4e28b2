-- Person lines split on commas (trailing empty parts dropped) into six lenient columns.
WITH t AS (SELECT line_id, line, regexp_replace(line, ',+$', '') AS s FROM people_lines),
p AS (SELECT line_id, CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ',') END AS parts FROM t)
SELECT line_id, parts[1] AS id, parts[2] AS name,
       CASE WHEN regexp_full_match(parts[3], '-?[0-9]{1,10}')
                 AND TRY_CAST(parts[3] AS BIGINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(parts[3] AS INTEGER) END AS age,
       parts[4] AS phone, parts[5] AS email, parts[6] AS city
FROM p
