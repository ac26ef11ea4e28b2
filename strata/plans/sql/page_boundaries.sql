-- Pages of 100 rows in key order: first and last key, rows and current cells.
WITH current_columns AS (
  SELECT DISTINCT row_key, family, qualifier FROM wide_cells WHERE ttl_ms IS NULL OR ts + ttl_ms >= 1774742400000
),
keys AS (SELECT row_key, count(*) AS cells, row_number() OVER (ORDER BY row_key) AS n FROM current_columns GROUP BY row_key)
SELECT CAST(ceil(n / 100.0) AS BIGINT) AS page, min(row_key), max(row_key), count(*), CAST(sum(cells) AS BIGINT)
FROM keys GROUP BY page
