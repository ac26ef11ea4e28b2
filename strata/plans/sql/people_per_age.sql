-- Person records counted per parsed age (NULL for an invalid age).
WITH t AS (SELECT line_id, line, regexp_replace(line, ',+$', '') AS s FROM people_lines),
p AS (SELECT line_id, CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ',') END AS parts FROM t),
r AS (
  SELECT CASE WHEN regexp_full_match(parts[3], '-?[0-9]{1,10}')
                   AND TRY_CAST(parts[3] AS BIGINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(parts[3] AS INTEGER) END AS age
  FROM p
)
SELECT age, count(*) AS people FROM r GROUP BY age
