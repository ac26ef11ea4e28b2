-- The merged table without versions of deleted columns up to each delete's time.
WITH merged AS (
  SELECT row_key, family, qualifier, ts, value, ttl_ms FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, ts
                                 ORDER BY value DESC, ttl_ms DESC NULLS LAST) AS rn
    FROM wide_cells) WHERE rn = 1
),
live AS (SELECT * FROM merged WHERE ttl_ms IS NULL OR ts + ttl_ms >= 1774742400000),
cur AS (
  SELECT row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS rn FROM live)
  WHERE rn = 1
)
, d AS (SELECT row_key, family, qualifier, max(ts) AS upto FROM cell_edits WHERE op = 'delete_column'
        GROUP BY row_key, family, qualifier)
SELECT m.* FROM merged m LEFT JOIN d USING (row_key, family, qualifier) WHERE d.upto IS NULL OR m.ts > d.upto
