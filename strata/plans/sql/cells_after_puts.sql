-- The merged table after the puts: a put replaces the cell with its key, the latest edit wins; puts without a value or qualifier are skipped.
WITH merged AS (
  SELECT row_key, family, qualifier, ts, value, ttl_ms FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, ts
                                 ORDER BY value DESC, ttl_ms DESC NULLS LAST) AS rn
    FROM wide_cells) WHERE rn = 1
),
puts AS (
  SELECT row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY edit_id DESC) AS rn
    FROM cell_edits WHERE op = 'put' AND value IS NOT NULL AND qualifier IS NOT NULL) WHERE rn = 1
)
SELECT row_key, family, qualifier, ts, value, CAST(NULL AS BIGINT) AS ttl_ms FROM puts
UNION ALL
SELECT m.* FROM merged m ANTI JOIN puts p USING (row_key, family, qualifier, ts)
