-- Rows 101 to 200 in key order with all their current cells.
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
, keys AS (SELECT row_key, CAST(row_number() OVER (ORDER BY row_key) AS INTEGER) AS row_no FROM (SELECT DISTINCT row_key FROM cur))
SELECT k.row_no, c.* FROM cur c JOIN keys k USING (row_key) WHERE k.row_no BETWEEN 101 AND 200
