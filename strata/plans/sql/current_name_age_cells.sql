-- Current f1:name and f1:age cells of every row.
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
SELECT * FROM cur WHERE family = 'f1' AND qualifier IN ('name', 'age')
