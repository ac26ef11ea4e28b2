-- Current cells of five requested keys; unknown keys give a row of NULLs.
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
, req AS (SELECT unnest(['000000000003', '000000000010', '000000000017', '3', '999999999999']) AS request_key)
SELECT r.request_key, c.family, c.qualifier, c.ts, c.value FROM req r LEFT JOIN cur c ON c.row_key = r.request_key
