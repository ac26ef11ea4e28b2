-- Rows with key prefix 0000000000 whose current f1:name is Quzimi or absent.
WITH live AS (
  SELECT row_key, family, qualifier, ts, value, ttl_ms FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, ts
                                 ORDER BY value DESC, ttl_ms DESC NULLS LAST) AS rn
    FROM wide_cells WHERE ttl_ms IS NULL OR ts + ttl_ms >= 1774742400000) WHERE rn = 1
),
cur AS (
  SELECT row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS rn FROM live)
  WHERE rn = 1
)
, named AS (SELECT row_key, value FROM cur WHERE family = 'f1' AND qualifier = 'name')
SELECT c.* FROM cur c
WHERE starts_with(c.row_key, '0000000000')
  AND (c.row_key IN (SELECT row_key FROM named WHERE value = 'Quzimi'::BLOB)
       OR c.row_key NOT IN (SELECT row_key FROM named))
