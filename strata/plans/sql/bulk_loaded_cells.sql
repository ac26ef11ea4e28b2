-- The merged user table with the imported cells loaded as puts without TTL.
WITH t AS (SELECT line, regexp_replace(line, ' +$', '') AS s FROM import_lines),
p AS (SELECT line, CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ' ') END AS parts FROM t),
best AS (SELECT parts[1] AS row_key, max(line) AS line FROM p WHERE len(parts) >= 3 AND parts[1] <> '' GROUP BY parts[1]),
bp AS (SELECT row_key, string_split(regexp_replace(line, ' +$', ''), ' ') AS parts FROM best),
imported AS (
  SELECT row_key, 'f1' AS family, 'name' AS qualifier, CAST(1774742400000 AS BIGINT) AS ts, encode(parts[2]) AS value FROM bp
  UNION ALL
  SELECT row_key, 'f1', 'age', CAST(1774742400000 AS BIGINT), encode(parts[3]) FROM bp
),
merged AS (
  SELECT row_key, family, qualifier, ts, value, ttl_ms FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, ts
                                 ORDER BY value DESC, ttl_ms DESC NULLS LAST) AS rn
    FROM wide_cells) WHERE rn = 1
)
SELECT row_key, family, qualifier, ts, value, CAST(NULL AS BIGINT) AS ttl_ms FROM imported
UNION ALL
SELECT m.* FROM merged m ANTI JOIN imported i USING (row_key, family, qualifier, ts)
