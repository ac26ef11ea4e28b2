-- Expired cells dropped, then duplicates merged, then the family version rules applied.
WITH unexpired AS (SELECT * FROM wide_cells WHERE ttl_ms IS NULL OR ts + ttl_ms >= 1774742400000),
src AS (
  SELECT row_key, family, qualifier, ts, value, ttl_ms FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, ts
                                 ORDER BY value DESC, ttl_ms DESC NULLS LAST) AS rn
    FROM unexpired) WHERE rn = 1
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS INTEGER) AS version
  FROM src
),
kept AS (
  SELECT r.* FROM ranked r LEFT JOIN family_policy p USING (family)
  WHERE r.version <= coalesce(p.max_versions, 1)
    AND (r.version <= coalesce(p.min_versions, 0) OR p.ttl_seconds IS NULL
         OR r.ts >= 1774742400000 - p.ttl_seconds * 1000)
)
SELECT row_key, family, qualifier, ts, value, ttl_ms FROM kept
